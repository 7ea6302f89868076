import random
import re

import duckdb
import pytest

from drivelake.llm import queries, queries_sql
from drivelake.llm.decontamination import find_contamination
from drivelake.operators.lookup import BROADCAST_SETTING
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text, items):
    doc_tokens = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = reference_tokenize(item_text)
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(doc_tokens) - n + 1):
            if tuple(doc_tokens[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(doc_tokens), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hits_match_brute_force(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    rng, long_item = random.Random(0), words(1, 40)
    # A two-word vocabulary produces many tied hashes and many matches at or just below the ten-word threshold.
    items = [(i, " ".join(rng.choices("ab", k=14))) for i in range(8, 14)]
    items += [(20 + size, make_text(size + 100, size)) for size in (1, 3, 5, 7, 9)]
    items += [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (2, None),
        (3, "?!"),
        (None, "École Ünë x_y"),
    ]
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(1, 60)))) for i in range(60)]
    rows += [
        (100 + start, f"x {', '.join(long_item[start : start + 9 + start % 3])}; y")
        for start in range(30)
    ]
    rows += [(200 + i, f"{text}") for i, (_, text) in enumerate(items)]
    rows += [
        (300, None),
        (301, ""),
        (302, "école ünë x y"),
        (None, "ÉCOLE ÜNë X-Y"),
        rows[70],
        (70, items[7][1]),
    ]
    rows += [(303, f"{make_text(7, 20_000)} {' '.join(long_item[-10:])}")]

    result_df = find_contamination(
        with_conflicting_columns(table(spark, rows), "n_hit"),
        table(spark, items, ITEMS_SCHEMA),
    )
    actual = collect_and_check_passthrough(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        n_words, hits, item_ids = brute_force_overlap(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hits),
            item_ids,
            bool(hits),
        )
        assert [
            position
            for span in row.hit_spans
            for position in range(span.start, span.stop)
        ] == hits


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, make_text(1, 20))])
    items_df = table(spark, [(1, make_text(1, 20))], ITEMS_SCHEMA)
    assert [
        row.contaminated
        for row in find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA)).collect()
    ] == [False]
    assert not find_contamination(table(spark, []), items_df).collect()


def test_benchmark_contamination_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{tiny_dir}/{name}.parquet'")
        expected = conn.execute(queries_sql.CONTAMINATION_SQL).fetchall()
    assert sorted(
        map(tuple, queries.benchmark_contamination(spark, tiny_dir).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
