import random
from collections import Counter

import pytest

from drivelake.llm import joins, spelling
from drivelake.llm.spelling import group_spellings, extract_word_occurrences
from tests.llm.corpora import levenshtein, table, with_conflicting_columns


def reference_groups(
    counts: dict[str, int], neighbors: dict[str, list[str]]
) -> list[tuple]:
    """Compute the expected spelling group rows from each word's count and edit-distance neighbors."""
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    rows = [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    ]
    return sorted(rows)


def make_occurrences_df(spark, counts: dict):
    counts_df = table(spark, counts.items(), "word STRING, times INT")
    return counts_df.selectExpr("word", "explode(sequence(1, times))").select("word")


def groups(occurrences_df, **options) -> list[tuple]:
    return sorted(map(tuple, group_spellings(occurrences_df, **options).collect()))


@pytest.mark.parametrize("max_key_rows", [6, 10_000])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, max_key_rows):
    monkeypatch.setattr(spelling, "MAX_KEY_ROWS", max_key_rows)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices("aé𝕓", [5, 3, 1], k=rng.randint(1, 9))) for _ in range(700)
    ]
    counts = {word: rng.choice([1, 1, 2, 5, 25, 125]) for word in random_words}
    neighbors = {
        a: [b for b in counts if abs(len(a) - len(b)) < 2 and levenshtein(a, b) == 1]
        for a in counts
    }
    expected = reference_groups(counts, neighbors)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert (
        groups(make_occurrences_df(spark, counts), min_length=1, min_count=1)
        == expected
    )


def test_thresholds_are_inclusive_and_ties_break_lexicographically(spark):
    counts = {
        "sailor": 25,
        "tailor": 25,
        "bailor": 5,
        "mailor": 4,
        "ailor": 900,
        "garden": 29,
        "warden": 6,
    }
    counts |= {None: 9, "": 9}
    assert groups(
        with_conflicting_columns(
            make_occurrences_df(spark, counts), "n", "other", "rest"
        )
    ) == [
        ("bailor", "sailor", "sailor", 5, 2, 25),
        ("garden", None, "garden", 29, 1, None),
        ("sailor", None, "sailor", 25, 2, None),
        ("tailor", None, "tailor", 25, 2, None),
        ("warden", None, "warden", 6, 1, None),
    ]


def test_compares_long_words_and_counts_transposition_as_two_edits(spark):
    long_word = "ab" * 100_000
    counts = {
        long_word: 25,
        long_word[:77] + long_word[78:]: 5,
        "fields": 25,
        "feilds": 5,
    }
    actual = {
        word: (correction, n_neighbors)
        for word, correction, _, _, n_neighbors, _ in groups(
            make_occurrences_df(spark, counts)
        )
    }
    assert list(map(actual.get, counts)) == [
        (None, 1),
        (long_word, 1),
        (None, 0),
        (None, 0),
    ]


def test_candidate_pairs_scale_linearly_when_all_words_share_a_prefix(spark):
    def count_candidate_pairs(n_words: int) -> int:
        rng = random.Random(n_words)
        random_words = {
            "abcdefgh" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
            for _ in range(n_words)
        }
        substrings = spelling._find_shared_substrings(
            table(spark, [(word, 5) for word in random_words], "word STRING, n BIGINT")
        ).collect()
        join_side_counts = Counter((row.key, row.gives_chunks) for row in substrings)
        return sum(
            size * join_side_counts[key, False]
            for (key, gives_chunks), size in join_side_counts.items()
            if gives_chunks
        )

    assert count_candidate_pairs(4000) < 4000


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = [
        (1, "Überall STRASSE,straße 12abcdef3 short łańcuszek"),
        (2, None),
        (3, ""),
        (None, "Nobody"),
    ] * 2
    actual = Counter(
        map(
            tuple,
            extract_word_occurrences(
                with_conflicting_columns(table(spark, docs), "word")
            ).collect(),
        )
    )
    expected = [
        (1, word) for word in ("Überall", "strasse", "straße", "abcdef", "cuszek")
    ] + [(None, "nobody")]
    assert actual == dict.fromkeys(expected, 2)


def test_empty_input_returns_no_rows_and_min_ratio_must_exceed_one(spark):
    empty_df = extract_word_occurrences(table(spark, []))
    assert groups(empty_df) == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(empty_df, min_ratio=1)
