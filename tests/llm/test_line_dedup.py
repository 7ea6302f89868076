import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from drivelake.llm import joins, line_dedup
from drivelake.llm.edit_distance import edit_distance
from drivelake.llm.line_dedup import dedup_lines
from drivelake.llm.segments import build_blocking_entries
from tests.llm.corpora import (
    collect_and_check_passthrough,
    levenshtein,
    make_text,
    table,
    with_conflicting_columns,
)


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(rows, max_edits, min_chars):
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in (text or "").split("\n"):
            candidates = [
                prev
                for prev in seen
                if abs(len(prev) - len(line)) <= max_edits and len(prev) >= min_chars
            ]
            if line.strip() and line in seen:
                n_exact += 1
            elif (
                line.strip()
                and len(line) >= min_chars
                and any(levenshtein(prev, line) <= max_edits for prev in candidates)
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            if line.strip():
                seen.append(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            n_exact,
            n_near,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_banded_edit_distance_matches_capped_levenshtein(spark, limit):
    rng, alphabet = random.Random(limit), "ab😀é"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 6), alphabet))
        for text in texts
    ]
    distances_df = table(spark, pairs, "a STRING, b STRING").select(
        "*", edit_distance(col("a"), col("b"), limit)
    )
    for a, b, distance in distances_df.collect():
        assert distance == min(levenshtein(a, b), limit + 1), (a, b)


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "tile_lines"), [(2, 20, 64), (3, 6, 2)]
)
def test_dedup_matches_brute_force(
    spark, monkeypatch, max_edits, min_chars, tile_lines
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", tile_lines)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 8)
    rng = random.Random(max_edits)
    boilerplate = make_text(99, 7)
    base_lines = [make_text(seed, 30)[: rng.randint(1, 75)] for seed in range(45)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), "abé😀 ")
        for _ in range(220)
    ]
    # Create hot keys: lines that share boilerplate, and numbers that are permutations of the same digits.
    lines += [f"{boilerplate} {make_text(seed, 4)[:9]}" for seed in range(80)]
    lines += [
        f"order number {''.join(rng.sample('0123456789', 10))} shipped"
        for _ in range(40)
    ]
    lines += ["subscribe to our newsletter"] * 60 + ["", "  "] * 5
    rng.shuffle(lines)
    rows = [(i - 3, "\n".join(lines[i::40])) for i in range(40)]
    rows += [
        rows[5],
        (50, None),
        (51, ""),
        (None, rows[0][1]),
        (52, f"{lines[0]}\nx1"),
        (52, f"y1\n{lines[1]}"),
    ]

    deduped_df = dedup_lines(
        with_conflicting_columns(table(spark, rows), "n_near_lines"),
        max_edits,
        min_chars,
    )
    actual = Counter(
        (r.doc_id, r.text, r.n_exact_lines, r.n_near_lines)
        for r in collect_and_check_passthrough(deduped_df)
    )
    assert actual == brute_force_dedup(rows, max_edits, min_chars)
    assert sum(n_near for *_, n_near in actual) > 30


def build_partitioned_entries(
    spark, lines, max_edits, pairs_per_entry, is_probe=lambda line_id: True
):
    rows = [(line_id, line, is_probe(line_id)) for line_id, line in enumerate(lines)]
    return build_blocking_entries(
        table(spark, rows, "digest INT, line STRING, probing BOOLEAN"),
        max_edits,
        pairs_per_entry,
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_splitting_hot_keys_preserves_all_near_duplicate_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["aaaaaaaaaaaa", "ababababab", "id 17 paid 42", "x😀"]
    lines = sorted(
        {
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), "ab1😀")
            for _ in range(260)
        }
    )
    all_keys = defaultdict(set)
    indexed_keys = defaultdict(set)
    for key, line_id, indexed in build_partitioned_entries(
        spark, lines, max_edits, 6, lambda line_id: line_id % 5 > 0
    ).collect():
        all_keys[line_id].add(key)
        indexed_keys[line_id] |= {key} if indexed else set()
    pairs = permutations(range(len(lines)), 2)
    near_pairs = [
        (a, b)
        for a, b in pairs
        if a % 5 and levenshtein(lines[a], lines[b]) <= max_edits
    ]
    assert len(near_pairs) > 200 and not [
        (lines[a], lines[b])
        for a, b in near_pairs
        if all_keys[a].isdisjoint(indexed_keys[b])
    ]


@pytest.mark.parametrize(
    "template", ["{text} {0}", "{0} {text} {1}", "{text} {0} {text}"]
)
def test_candidate_pairs_scale_linearly_for_templated_lines(spark, template):
    def count_candidate_pairs(num_lines: int) -> int:
        rng = random.Random(num_lines)
        text = make_text(7, 12)
        lines = [
            template.format(*rng.sample(range(10**11, 10**12), 2), text=text)
            for _ in range(num_lines)
        ]
        pair_counts_df = (
            build_partitioned_entries(spark, lines, 2, 16)
            .groupBy("key")
            .agg((count("*") * count_if("indexed")).alias("pairs"))
        )
        return pair_counts_df.agg(F.sum("pairs")).first()[0] or 0

    assert count_candidate_pairs(8000) < 8000 * 16


def test_counts_edits_at_both_ends_of_very_long_line(spark):
    line = make_text(1, 20_000)
    rows = [
        (1, line),
        (2, f"X{line[1:-1]}Y"),
        (3, f"Z{line[1:50_000]}Z{line[50_000:-1]}Z"),
    ]
    assert {
        row.doc_id: row.n_near_lines
        for row in dedup_lines(table(spark, rows)).collect()
    } == {1: 0, 2: 1, 3: 0}


def test_empty_input_returns_no_rows(spark):
    deduped_df = dedup_lines(table(spark, []))
    assert (
        deduped_df.columns == ["doc_id", "text", "n_exact_lines", "n_near_lines"]
        and not deduped_df.collect()
    )
