import random

import numpy as np
import pyarrow as pa

from drivelake.llm import joins
from drivelake.llm.buffers import TextBuffer
from drivelake.llm.substring_dedup import (
    Chunker,
    dedup_substrings,
    compute_gear_hashes,
    find_word_spans,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
    words,
)


def test_gear_hash_matches_rolling_hash_recurrence():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(compute_gear_hashes(np.array([byte]))[0]))
            % (1 << 16)
        )
    assert compute_gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunks_cover_text_and_insertion_changes_only_nearby_chunks():
    text = make_text(0, 3000)
    buffer = TextBuffer(
        pa.array([text, f"{text[:9000]} a few new words {text[9000:]}"])
    )
    chunks = Chunker().chunks(buffer, find_word_spans(buffer))
    is_original = chunks.owners == 0
    assert (
        b"".join(
            buffer.raw[a:b]
            for a, b in zip(chunks.starts[is_original], chunks.stops[is_original])
        )
        == text.encode()
    )
    assert chunks.words.max() <= 12 and len(set(chunks.words)) > 6
    assert (
        len(set(chunks.digests[is_original]) - set(chunks.digests[~is_original])) <= 6
    )


def test_removes_all_and_only_later_occurrences_of_long_passages(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng = random.Random(0)
    common_passage = make_text(5000, 70)
    passages = [make_text(1000 + i, 50) for i in range(150)]
    passages += [" ".join(rng.choices("abcdefgh", k=50)) for _ in range(50)]
    passages += ["".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(50))]

    def pad_passage(seed: int, passage: str) -> str:
        return f"{make_text(seed, rng.randint(0, 40))} {passage} {make_text(10_000 + seed, rng.randint(0, 40))}".strip()

    unchanged_rows = [
        (n, pad_passage(n, passage))
        for n, passage in enumerate([*passages, common_passage])
    ]
    unchanged_rows += [
        (300 + n, pad_passage(300 + n, make_text(6000, 49))) for n in range(30)
    ]
    unchanged_rows += [
        (400, None),
        (401, ""),
        (402, " \n"),
        (403, " \n"),
        unchanged_rows[0],
    ]
    duplicate_passages = {
        500 + n: passage
        for n, passage in enumerate([*passages, *[common_passage] * 60])
    }
    duplicate_passages |= {
        None: common_passage,
        900: make_text(7000, 60),
        901: common_passage,
    }
    rows = [
        (doc_id, pad_passage(doc_id or 999, passage))
        for doc_id, passage in duplicate_passages.items()
    ][:-2]
    rows += [
        (900, f"{duplicate_passages[900]} then {duplicate_passages[900]}"),
        (901, f"{make_text(8000, 150_000)} {common_passage}"),
    ]

    actual = collect_and_check_passthrough(
        dedup_substrings(
            with_conflicting_columns(
                table(spark, unchanged_rows + rows), "removed_bytes"
            )
        )
    )
    original_texts = dict(unchanged_rows + rows)
    corpus = "|".join(filter(None, original_texts.values()))
    assert len(actual) == len(unchanged_rows + rows)
    for row in actual:
        if row.doc_id not in duplicate_passages:
            assert (row.text, row.removed_spans, row.removed_bytes) == (
                original_texts[row.doc_id],
                [],
                0,
            )
            continue
        ((start, stop),), original_bytes = (
            row.removed_spans,
            original_texts[row.doc_id].encode(),
        )
        # The removed span may extend past the passage if two occurrences happen to share an adjacent word.
        removed_text = original_bytes[start:stop].decode()
        assert (
            duplicate_passages[row.doc_id] in removed_text
            and corpus.count(removed_text) > 1
        )
        assert (row.text.encode(), row.removed_bytes) == (
            original_bytes[:start] + original_bytes[stop:],
            stop - start,
        )


def test_removes_all_words_found_by_brute_force_50_gram_lookup(spark):
    rng = random.Random(1)
    sources = [words(seed, 150) for seed in range(12)]
    texts = []
    for doc_id in range(150):
        tokens = []
        for part in range(rng.randint(1, 4)):
            start = rng.randrange(100)
            tokens += rng.choice(sources)[start : start + rng.randint(20, 70)]
            tokens += [
                f"own-{doc_id}-{part}-{i}-{rng.random()}"
                for i in range(rng.randint(1, 3))
            ]
        texts.append(tokens)
    seen_ngrams, expected = set(), {}
    for doc_id, tokens in enumerate(texts):
        duplicate_positions = set()
        for i in range(len(tokens) - 49):
            if (ngram := tuple(tokens[i : i + 50])) in seen_ngrams:
                duplicate_positions.update(range(i, i + 50))
            seen_ngrams.add(ngram)
        expected[doc_id] = duplicate_positions

    for row in dedup_substrings(
        table(spark, enumerate(map(" ".join, texts)))
    ).collect():
        original_bytes = " ".join(texts[row.doc_id]).encode()
        removed_ranges = [
            range(
                original_bytes[:start].count(b" "),
                original_bytes[:stop].count(b" ") + 1,
            )
            for start, stop in row.removed_spans
        ]
        assert expected[row.doc_id] <= {
            i for word_range in removed_ranges for i in word_range
        }
        assert all(
            len(word_range) >= 50 for word_range in removed_ranges
        ) and row.text.count("own-") == original_bytes.count(b"own-")
    assert 20 < sum(map(bool, expected.values())) < 130


def test_detects_duplicate_passage_whose_middle_first_occurs_in_another_document(spark):
    passage = words(1, 52)
    texts = [passage[2:-2], passage, passage, passage[:49]]
    rows = [
        (n, f"{make_text(10 + n, 30)} {' '.join(text)} {make_text(20 + n, 30)}")
        for n, text in enumerate(texts)
    ]
    removed_bytes = dict(
        dedup_substrings(table(spark, rows)).select("doc_id", "removed_bytes").collect()
    )
    assert removed_bytes == {0: 0, 1: 0, 2: len(" ".join(passage).encode()), 3: 0}


def test_handles_empty_input_and_null_text(spark):
    assert not dedup_substrings(table(spark, [])).collect()
    assert [
        row.text for row in dedup_substrings(table(spark, [(1, None)])).collect()
    ] == [None]


def test_distinct_texts_with_same_id_do_not_affect_each_other(spark):
    passage = make_text(0, 120)
    rows = [
        (doc_id, f"{make_text(seed, 30)} {passage}")
        for seed, doc_id in enumerate([1, 1, 2], 1)
    ] + [(2, make_text(9, 200))]
    actual = sorted(
        (row.doc_id, row.removed_bytes)
        for row in dedup_substrings(table(spark, rows)).collect()
    )
    assert actual == [(1, 0), (1, 0), (2, 0), (2, len(passage.encode()))]
