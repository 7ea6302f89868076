import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from drivelake.llm import joins, linking
from drivelake.llm.graph import find_connected_components
from drivelake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    flag_near_duplicates,
)
from drivelake.llm.probminhash import (
    ExactSimilarity,
    generate_arrivals,
    compute_sketches,
    extract_weighted_shingles,
)
from drivelake.llm.rare_shingles import build_candidate_blocks
from tests.llm.corpora import (
    split_on_whitespace,
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
    words,
)


def shingle_weights(text):
    tokens = split_on_whitespace((text or "").encode().lower().decode())
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    if x.keys().isdisjoint(y):
        return 0.0
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = [
        (xi, yi, count) for (xi, yi), count in weight_pair_counts.items() if xi and yi
    ]
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pair_counts.items())
        for xi, yi, n in shared
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if value == high else value for node, value in labels.items()
        }
    return labels


def replace_words(tokens: list[str], *positions: int) -> list[str]:
    return [
        f"new{positions}" if i in positions else word for i, word in enumerate(tokens)
    ]


def test_exact_similarity_and_sketch_estimates_match_probability_jaccard():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", weights=(bias, 1), k=400))
        for bias in (1, 1, 2, 4, 9, 30)
    ] + ["a b", "c"]
    shingles = extract_weighted_shingles(pa.array(texts), 5)
    similarity = ExactSimilarity(shingles)
    sketches = compute_sketches(shingles, 4000)
    for i, text in enumerate(texts):
        expected = [
            probability_jaccard(shingle_weights(text), shingle_weights(other))
            for other in texts
        ]
        assert similarity(i, np.arange(len(texts))) == pytest.approx(expected)
        assert (sketches == sketches[i]).mean(axis=1) == pytest.approx(
            expected, abs=0.035
        )


def test_early_stopping_does_not_change_sketch_registers():
    for text in ("one", make_text(1, 30) * 3, make_text(2, 400)):
        shingles = extract_weighted_shingles(pa.array([text]), 5)
        interarrival_times, target_registers, register_values = generate_arrivals(
            shingles.hashes, np.arange(600), 16
        )
        arrival_times = interarrival_times.cumsum(axis=1) / shingles.weights[:, None]
        first_arrivals = [
            np.where(target_registers == register, arrival_times, np.inf).argmin()
            for register in range(16)
        ]
        assert (
            compute_sketches(shingles, 16)[0].tolist()
            == register_values.ravel()[first_arrivals].tolist()
        )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [make_text(0, 9), *map(str, range(3000))]
    single_sketch, batched_sketch = (
        compute_sketches(extract_weighted_shingles(pa.array(batch), 5), 240)[0]
        for batch in (texts[:1], texts)
    )
    assert single_sketch.tolist() == batched_sketch.tolist()


def test_connected_components_of_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(40)] + [
        (199, node) for node in range(100, 200)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    expected = {
        node: root
        for node, root in reference_connected_components(range(400), edges).items()
        if node != root
    }
    assert sorted(
        find_connected_components(table(spark, edges, "a BIGINT, b BIGINT")).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("block_members", [512, 6])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, block_members):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", block_members)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng = random.Random(1)
    original = words(1, 120)
    chain_words = words(2, 220)
    texts = [
        replace_words(original, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(50)
    ]
    # Add a transitive chain with dissimilar ends, texts dominated by a shared passage, and a pair with similarity exactly 0.8.
    texts += [chain_words[start : start + 100] for start in range(0, 120, 8)]
    texts += [words(3, 80) + words(seed, rng.randint(6, 30)) for seed in range(10, 40)]
    texts += [
        words(4, 44),
        words(4, 54),
        words(5, 43),
        words(5, 54),
        words(6, 20_000),
        replace_words(words(6, 20_000), 9),
    ]
    texts = [
        *map(" ".join, texts),
        *["many copies of this text are about"] * 40,
        "two words",
        "Two  Words",
        "two",
    ]
    texts += [None, "", " \n"]
    rng.shuffle(texts)
    weights = [shingle_weights(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]

    actual = collect_and_check_passthrough(
        flag_near_duplicates(with_conflicting_columns(table(spark, rows), "class_id"))
    )
    assert len(actual) == len(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected | {
        None: expected[4]
    }
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)


def find_similar_pairs(texts):
    weights = [shingle_weights(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]


def find_candidate_groups(spark, texts):
    indexed_shares = enumerate(
        SimilarityConfig().shingle_shares(pa.array(texts)).to_pylist()
    )
    rows = [
        (0, node, entry["shingle"], entry["share"])
        for node, entries in indexed_shares
        for entry in entries
    ]
    blocks_by_node = defaultdict(set)
    for row in build_candidate_blocks(
        table(spark, rows, "group BIGINT, node INT, shingle BIGINT, share DOUBLE"), 0.8
    ).collect():
        blocks_by_node[row.node].add(row.circle)
    return blocks_by_node


def test_similar_texts_share_candidate_block_regardless_of_weights(spark):
    rng = random.Random(2)
    base_texts = [
        rng.choices("abc", k=150),
        words(1, 12) * 6 + words(2, 30),
        words(3, 100),
    ]
    texts = [
        replace_words(
            rng.choice(base_texts), *rng.sample(range(100), rng.randint(0, 3))
        )
        for _ in range(150)
    ]
    texts = [" ".join(text) for text in [*texts, words(4, 44), words(4, 54)]]
    blocks_by_node = find_candidate_groups(spark, texts)
    pairs = find_similar_pairs(texts)
    assert len(pairs) > 500 and (150, 151) in pairs
    assert not [
        (a, b) for a, b in pairs if blocks_by_node[a].isdisjoint(blocks_by_node[b])
    ]


def test_pages_sharing_only_a_template_are_not_candidates(spark):
    texts = [f"{make_text(0, 100)} {make_text(seed, 16)}" for seed in range(1, 2001)]
    blocks_by_node = find_candidate_groups(spark, [*texts, f"{texts[7]} and more"])
    block_sizes = Counter(
        block for blocks in blocks_by_node.values() for block in blocks
    )
    assert blocks_by_node[7] & blocks_by_node[2000] and sum(
        size * size for size in block_sizes.values()
    ) < len(texts)


def test_large_groups_of_near_threshold_texts_lose_no_matches(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(linking, "MAX_STRAY_BLOCKS", 1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng = random.Random(3)
    # Two templates with a unique suffix per page, near duplicates of some pages, and copies with scattered edits.
    pages = [
        words(1, 100) + words(seed, rng.randint(11, 22)) for seed in range(100, 170)
    ]
    pages += [words(2, 100) + words(seed, 30) for seed in range(200, 290)]
    texts = pages + [page[:-1] for page in rng.sample(pages, 30)]
    texts += [
        replace_words(words(3, 200), *rng.sample(range(200), 4)) for _ in range(60)
    ]
    texts = [" ".join(text) for text in texts]
    expected = reference_connected_components(
        range(len(texts)), find_similar_pairs(texts)
    )
    actual = flag_near_duplicates(table(spark, enumerate(texts))).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert 100 < len(set(expected.values())) < len(texts) - 30


def test_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    first = make_text(1, 60)
    second = make_text(2, 60)
    third = make_text(3, 60)
    rows = [
        (5, first),
        (5, first),
        (6, f"{first} more"),
        (7, second),
        (7, third),
        (None, "no id"),
        (None, "no id"),
    ]
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    )
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [rows[0], rows[3], rows[4], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert not flag_near_duplicates(table(spark, [])).collect()
