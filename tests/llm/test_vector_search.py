import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from drivelake.llm import mtree, queries, vector_search
from drivelake.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from drivelake.llm.vector_search import VectorIndex, to_fixed_point
from drivelake.sources.scratch import releasing_scratch
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
MAX_INT64 = 2**63 - 1


def brute_force_search(
    vectors: dict, query_vectors: dict, top_k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors.items()):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if not (exclude_self and vec_id == query_id)
        }
        products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        scores = {
            vec_id: max(-MAX_INT64, min(product, MAX_INT64))
            for vec_id, product in products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:top_k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def search(spark, vectors, query_vectors, *options) -> list[tuple]:
    index = VectorIndex.build(
        with_conflicting_columns(table(spark, vectors, VECTORS_SCHEMA), "cell", "tree")
    )
    query_df = with_conflicting_columns(
        table(spark, query_vectors, VECTORS_SCHEMA).toDF("query_id", "vector"),
        "score",
        "lane",
    )
    return sorted(map(tuple, index.search(query_df, *options).collect()))


def make_clustered_vectors(
    count: int, dim: int, num_clusters: int, noise_std: int
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(num_clusters, dim))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(num_clusters, size=count)]
        + rng.normal(0, noise_std, (count, dim))
    ).astype(np.int64)


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(vector_search, "MAX_TREE_ROWS", 60)
    monkeypatch.setattr(mtree, "PAGE_ENTRIES", 4)


@pytest.mark.parametrize("kind", ["clusters", "ties", "lengths"])
def test_search_matches_brute_force_with_many_duplicate_vectors(
    spark, small_trees, kind
):
    rng = np.random.default_rng(0)
    matrix = {
        "clusters": make_clustered_vectors(900, 8, 12, 20),
        "ties": rng.integers(-1, 2, (900, 4)),
        "lengths": rng.integers(-9, 10, (900, 6)) * 10 ** rng.integers(0, 9, (900, 1)),
    }[kind]
    matrix[::3] = matrix[0]
    vectors = dict(zip(rng.permutation(np.arange(-450, 450)).tolist(), matrix.tolist()))
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0
    }
    assert search(
        spark, vectors.items(), query_vectors.items(), 5, True
    ) == brute_force_search(vectors, query_vectors, 5, True)


def test_search_handles_edge_case_rows_and_fewer_vectors_than_top_k(spark):
    vectors = {1: [], 2: [3], 3: [1, 2, 3], 4: [0, 0]}
    vectors |= {
        5: [MAX_INT64, MAX_INT64],
        6: [2**27 + 1],
        MAX_INT64: [-MAX_INT64] * 5000,
    }
    dirty_rows = [(None, [1]), (7, None), (8, [1, None]), (3, [1, 2, 3]), (2, [-3])]
    query_vectors = {1: [2**27 + 1, -1], 2: [], 3: [5] * 6000}
    result = search(
        spark,
        [*vectors.items(), *dirty_rows],
        [*query_vectors.items(), *dirty_rows[:3]],
        9,
    )
    assert result == brute_force_search(vectors, query_vectors, 9, False)


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []
    assert search(spark, [(1, [1])], [(1, [1])], 5, True) == []


def test_saved_index_stays_exact_when_extended_with_larger_dimensions_and_norms(
    spark, small_trees, tmp_path
):
    initial_vectors = dict(enumerate(make_clustered_vectors(300, 4, 6, 20).tolist()))
    new_vectors = dict(
        enumerate((3 * make_clustered_vectors(200, 6, 2, 200)).tolist(), 280)
    )
    with releasing_scratch(spark):
        VectorIndex.build(table(spark, initial_vectors.items(), VECTORS_SCHEMA)).save(
            f"{tmp_path}/index"
        )
    saved_index = VectorIndex.load(spark, f"{tmp_path}/index")
    new_df = table(
        spark,
        [*new_vectors.items(), *new_vectors.items(), (None, [1]), (999, None)],
        VECTORS_SCHEMA,
    )
    index = saved_index.extended(with_conflicting_columns(new_df, "cell", "tree"))
    vectors = new_vectors | initial_vectors
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0
    }
    result_df = index.search(
        table(spark, query_vectors.items(), VECTORS_SCHEMA).toDF("query_id", "vector"),
        5,
        True,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        vectors, query_vectors, 5, True
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(f"{tmp_path}/index")


def test_empty_index_can_be_saved_and_extended_including_with_empty_input(
    spark, tmp_path
):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(4, [2, 3])], VECTORS_SCHEMA)
    VectorIndex.build(empty_df).save(f"{tmp_path}/index")
    index = (
        VectorIndex.load(spark, f"{tmp_path}/index")
        .extended(single_row_df)
        .extended(empty_df)
    )
    assert index.search(single_row_df.toDF("query_id", "vector")).collect() == [
        (4, 1, 4, 13)
    ]


def test_to_fixed_point_floors_values_and_returns_null_for_non_finite_input(spark):
    rows = [
        ([0.5, -0.001, 1e30],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    result = (
        table(spark, rows, "embedding ARRAY<FLOAT>")
        .select(to_fixed_point(col("embedding")))
        .collect()
    )
    assert [vector for (vector,) in result] == [
        [128, -1, MAX_INT64],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bulk_load_computes_covering_radii_and_parent_distances():
    vectors = make_clustered_vectors(3000, 6, 20, 30)
    pages = mtree.bulk_load(np.arange(3000), vectors, vectors[0], page_entries=16)

    def validate_subtree(page_id: int, routing_vector: np.ndarray) -> np.ndarray:
        page = pages[page_id]
        assert len(page.refs) <= 16
        assert np.allclose(
            page.parent_distances, np.linalg.norm(page.vectors - routing_vector, axis=1)
        )
        if page.is_leaf:
            return page.refs
        ids_per_child = list(map(validate_subtree, page.refs, page.vectors))
        for subtree_ids, vector, radius in zip(ids_per_child, page.vectors, page.radii):
            assert np.linalg.norm(
                vectors[subtree_ids] - vector, axis=1
            ).max() == pytest.approx(radius)
        return np.concatenate(ids_per_child)

    assert sorted(validate_subtree(0, vectors[0])) == list(range(3000))


def test_radii_and_parent_distances_both_prune_score_computations(monkeypatch):
    vectors = make_clustered_vectors(20_000, 3, 2000, 1)
    score_counts = []
    exact_scores = mtree.exact_scores

    def spy_exact_scores(queries, entries):
        score_counts.append(len(queries) * len(entries))
        return exact_scores(queries, entries)

    monkeypatch.setattr(mtree, "exact_scores", spy_exact_scores)
    pages = mtree.bulk_load(np.arange(len(vectors)), vectors, vectors[0])
    for query in vectors[:50]:
        scores = np.full((1, 5), mtree.NO_SCORE)
        ids = np.full((1, 5), mtree.NO_ID)
        mtree.BestFirstSearch(pages, query[None], scores, ids, None).run(vectors[0])
        assert scores[0].tolist() == sorted(vectors @ query, reverse=True)[:5]
    leaf_size = np.mean([len(page.refs) for page in pages if page.is_leaf])
    assert (
        sum(score_counts) < 0.02 * 50 * len(vectors)
        and np.mean(score_counts) < 0.9 * leaf_size
    )


def test_search_prunes_distant_cells(spark, small_trees):
    vectors_df = table(
        spark, enumerate(make_clustered_vectors(1200, 8, 4, 5).tolist()), VECTORS_SCHEMA
    )
    index = VectorIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id = 0").selectExpr(
        "vector", "-1L AS cell", "0L AS tree", "990000L AS bar_score"
    )
    assert 0 < index._other_trees_in_reach(query_df).count() < index.trees.sum() / 2


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, sample_dir),
        connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table(),
    )
