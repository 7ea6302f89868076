import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from drivelake.functions.vectors import is_valid_vector
from drivelake.queries import chunking_sql, searching
from drivelake.search import exact, quantized
from drivelake.search.cell_index import CellIndex
from drivelake.search.distilled import DistilledEncoder
from drivelake.search.encoders import embed
from drivelake.sources.dataset import read_table
from tests.awkward_data import write_dataset
from tests.encoders import make_char_count_encoder
from tests.support import connect_duckdb, fix, make_df, collect_tuples, unit_vectors

INDEX_SCHEMA = "chunk_id BIGINT, vector ARRAY<FLOAT>"


def pad_vector(*components: float) -> list[float]:
    return [*components] + [0.0] * (384 - len(components))


def queries_of(spark, vectors, top_k):
    return exact.build_vector_queries(
        make_df(
            spark, "search_requests", [(n, "", top_k, v) for n, v in enumerate(vectors)]
        )
    )


class Truth:
    """Ground-truth cosine similarities for every query-chunk pair."""

    def __init__(self, queries, chunks):
        self.rows, self.columns = (
            {key: n for n, key in enumerate(keys)} for keys, _ in (queries, chunks)
        )
        self.cosines = queries[1] @ chunks[1].T
        if queries is chunks:
            np.fill_diagonal(self.cosines, -np.inf)

    @classmethod
    def of(cls, data_dir: str) -> "Truth":
        requests, chunks = (
            pq.read_table(f"{data_dir}/{name}.parquet")
            for name in ("search_requests", "chunk_vectors")
        )
        return cls(
            unit_vectors(requests, "request_id", "q_vector"),
            unit_vectors(chunks, "chunk_id", "vector"),
        )

    def check(
        self, hits_df, expected_sizes: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Check result sizes and order. Return each hit's score error and its shortfall from the exact top-k cutoff."""
        hits_by_query = {
            query: list(rows)
            for query, rows in itertools.groupby(
                collect_tuples(hits_df), lambda row: row[0]
            )
        }
        assert set(hits_by_query) == {
            query for query in expected_sizes if query in self.rows
        }
        errors, shortfalls = [], []
        for query, rows in hits_by_query.items():
            cosines = self.cosines[self.rows[query]]
            assert [row[1] for row in rows] == list(
                range(1, min(expected_sizes[query], np.isfinite(cosines).sum()) + 1)
            )
            assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
            assert len({row[2] for row in rows}) == len(rows)
            exact_scores = cosines[[self.columns[row[2]] for row in rows]]
            errors.extend(np.abs(exact_scores - [row[3] for row in rows]))
            shortfalls.extend(np.sort(cosines)[-len(rows)] - exact_scores)
        return np.array(errors), np.array(shortfalls)


def get_expected_sizes(data_dir: str) -> dict[int, int]:
    sizes_sql = "SELECT request_id, coalesce(top_k, 5) AS k FROM search_requests WHERE k BETWEEN 1 AND 50"
    return dict(connect_duckdb(data_dir).sql(sizes_sql).fetchall())


def test_search_is_scale_invariant_and_ranks_invalid_vectors_last(spark):
    vectors = [
        pad_vector(0.0),
        pad_vector(-1.0),
        [1.0],
        pad_vector(0.0, 1.0),
        pad_vector(3e38),
        pad_vector(1e-40),
        None,
    ]
    hits_df = exact.search(
        queries_of(spark, [pad_vector(2.0)], 50),
        make_df(spark, INDEX_SCHEMA, enumerate(vectors)),
        columns=(),
    )
    assert [row[2:] for row in collect_tuples(hits_df)] == [
        (4, 1.0),
        (5, 1.0),
        (3, 0.0),
        (1, -1.0),
        (0, None),
        (2, None),
        (6, None),
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "large_dir"])
def test_cell_index_has_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    errors, shortfalls = Truth.of(data_dir).check(
        searching.search_approx(spark, data_dir), get_expected_sizes(data_dir)
    )
    assert errors.max() < 1e-8 and (shortfalls <= 1e-6).mean() >= 0.95


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approximate_neighbours_have_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    chunks = unit_vectors(
        pq.read_table(f"{data_dir}/chunk_vectors.parquet"), "chunk_id", "vector"
    )
    errors, shortfalls = Truth(chunks, chunks).check(
        searching.similar_chunks_approx(spark, data_dir), dict.fromkeys(chunks[0], 5)
    )
    assert errors.max() < 1e-8 and (shortfalls <= 1e-6).mean() >= 0.95


def test_cell_index_uses_enough_probes_for_unclustered_vectors(spark, store):
    vectors = np.random.default_rng(0).normal(size=(1530, 384)).astype(np.float32)
    index = CellIndex(store)
    index.build(make_df(spark, INDEX_SCHEMA, enumerate(vectors[30:])))
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    ground_truth = Truth((range(30), normalized[:30]), (range(1500), normalized[30:]))
    _, shortfalls = ground_truth.check(
        index.search(queries_of(spark, vectors[:30], 10)), dict.fromkeys(range(30), 10)
    )
    assert (shortfalls <= 1e-6).mean() >= 0.9


def test_multilevel_index_handles_many_duplicate_vectors(spark, store):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(2400, 6)) @ rng.normal(size=(6, 384))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, INDEX_SCHEMA, enumerate(vectors))
    index = CellIndex(store, cell_rows=8, fan_out=12)
    index.build(vectors_df)
    depth = store["cell_index"].note("depth")
    chunks = store["cell_index"].read().where(f"level >= {depth}")
    assert depth > 1 and chunks.where("vector IS NOT NULL").count() == 1601
    assert collect_tuples(chunks, "chunk_id") == list(zip(range(2400)))

    ids, normalized = unit_vectors(vectors_df.toArrow(), "chunk_id", "vector")
    hits_df = index.search(queries_of(spark, vectors[:30], 50))
    errors, shortfalls = Truth((ids[:30], normalized[:30]), (ids, normalized)).check(
        hits_df, dict.fromkeys(range(30), 50)
    )
    assert errors.max() < 1e-8 and (shortfalls <= 1e-6).mean() >= 0.95
    all_chunks = ids, normalized
    _, shortfalls = Truth(all_chunks, all_chunks).check(
        index.neighbours(vectors_df), dict.fromkeys(ids, 5)
    )
    assert (
        store["cell_index"].note("member_beam") <= 24
        and (shortfalls <= 1e-6).mean() >= 0.95
    )
    assert 0.96 <= store["cell_index"].note("member_recall") <= 1


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_quantized_search_error_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    errors, shortfalls = Truth.of(data_dir).check(
        searching.search_quantized(spark, data_dir), get_expected_sizes(data_dir)
    )
    assert errors.max() < 0.002 and shortfalls.max() < 0.004


def test_quantized_codes_are_compact_and_tolerate_dominant_dimension(spark):
    vectors = np.random.default_rng(0).normal(size=(50, 384)).astype(np.float32)
    vectors[:, 0] = np.linspace(0, 400, 50)
    vectors_df = make_df(spark, INDEX_SCHEMA, enumerate(vectors))
    codes_df = quantized.quantize(vectors_df)
    assert collect_tuples(codes_df.selectExpr("length(code)").distinct()) == [(384,)]
    ground_truth = Truth(
        *(unit_vectors(vectors_df.toArrow(), "chunk_id", "vector") for _ in range(2))
    )
    errors, _ = ground_truth.check(
        quantized.search_codes(queries_of(spark, vectors, 50), codes_df),
        dict.fromkeys(range(50), 50),
    )
    assert errors.max() < 0.005


def test_sentence_model_encodes_both_chunks_and_queries(spark, tiny_dir):
    query_texts = dict(
        connect_duckdb(tiny_dir)
        .sql("SELECT request_id, q FROM search_requests WHERE q IS NOT NULL")
        .fetchall()
    )
    hits = collect_tuples(
        searching.search_by_sentence_model(spark, tiny_dir, make_char_count_encoder()),
        "request_id",
        "text_repr",
        "similarity",
    )
    assert {hit[0] for hit in hits} == set(query_texts) & set(
        get_expected_sizes(tiny_dir)
    )
    for request_id, chunk_text, similarity in hits:
        a, b = (
            np.bincount([0, *(ord(c) % 384 for c in text)], minlength=384)
            for text in (chunk_text, query_texts[request_id])
        )
        assert similarity == pytest.approx(
            a @ b / np.linalg.norm(a) / np.linalg.norm(b)
        )


def test_recall_increases_with_probe_count(spark, sample_dir):
    report = searching.search_approx_recall(
        spark, sample_dir, probes=(1, 1000)
    ).toPandas()
    single_probe, exhaustive = (report[report.probes == count] for count in (1, 1000))
    assert (
        len(single_probe) == len(exhaustive) > 40
        and (exhaustive.recall == 1).all()
        and 0.5 < single_probe.recall.mean() < 1
    )


def test_distilled_encoder_predicts_held_out_vectors(spark, large_dir):
    archive_df = (
        read_table(spark, large_dir, "chunk_vectors")
        .where(is_valid_vector())
        .where("text_repr IS NOT NULL")
    )
    held_out = embed(
        archive_df.where("chunk_id % 4 = 0"),
        DistilledEncoder(archive_df.where("chunk_id % 4 != 0")),
        vector="guess",
    ).toArrow()
    (_, expected), (_, predicted) = (
        unit_vectors(held_out, "chunk_id", column) for column in ("vector", "guess")
    )
    assert (
        np.square(expected - predicted).sum()
        < 0.35 * np.square(expected - expected.mean(axis=0)).sum()
    )


def test_distilled_encoder_distinguishes_values_even_outside_training_range(
    spark, sample_dir
):
    template = "Speed: mean={:.2f}, std=1.00, max=9.00, min=0.00. CAN brake: mean={:.2f}. CAN steering: mean={:.2f}."
    cases = [
        (170, 0.5, 0),
        (250, 0.5, 0),
        (170, 1.0, 0),
        (170, 0.5, 90),
        (170, 0.5, -90),
        (170, 0.5, math.nan),
    ]
    texts_df = make_df(
        spark, "text_repr STRING", [(template.format(*case),) for case in cases]
    )
    vectors = embed(
        texts_df, DistilledEncoder(read_table(spark, sample_dir, "chunk_vectors"))
    ).toArrow()["vector"]
    assert len(np.unique(np.round(vectors.to_pylist(), 4), axis=0)) == len(cases)


def test_distilled_encoder_ranks_new_chunks_by_semantic_similarity(spark, tmp_path):
    # Synthetic training data whose embeddings point along one axis for slow driving and another for fast.
    archive = [
        (n, "", f"Speed: mean={n}.00", pad_vector(120.0 - n, float(n)))
        for n in range(120)
    ]
    tables = {
        "chunk_vectors": [
            *archive,
            (200, "", None, pad_vector(1.0)),
            (201, "", "Speed: mean=nan", None),
        ],
        "search_requests": [
            (1, "crawling", 1, pad_vector(1.0)),
            (2, "racing", 1, pad_vector(0.0, 1.0)),
        ],
        "gps_log": [
            fix(60 * n, speed=speed)
            for n, speed in enumerate([60.0, 110.0, 5.0, None, 0.0])
        ],
    }
    hits_df = searching.search_by_distilled_model(
        spark, write_dataset(tmp_path, tables)
    )
    assert collect_tuples(hits_df, "request_id", "chunk_id") == [(1, 2), (2, 1)]


def dtw_distance(first: list[float], second: list[float]) -> float:
    prev_row = [0.0] + [math.inf] * len(second)
    for x in first:
        row = [math.inf]
        for j, y in enumerate(second):
            row.append(abs(x - y) + min(prev_row[j], prev_row[j + 1], row[j]))
        prev_row = row
    return prev_row[-1]


def test_similar_speed_profiles_match_brute_force(spark, awkward_dir):
    profiles = connect_duckdb(awkward_dir).sql(f"""
        WITH {chunking_sql.chunked()}
        SELECT vehicle_id, chunk_id, list(top ORDER BY sec) FROM (
            SELECT vehicle_id, chunk_id, sec, max(speed) AS top FROM fixes
            WHERE isfinite(speed) AND speed BETWEEN 0 AND 300 GROUP BY ALL)
        GROUP BY ALL HAVING count(*) >= 50""").fetchall()
    expected = []
    for *query_key, query_speeds in sorted(
        profiles, key=lambda row: (-round(max(row[2]) - min(row[2]), 6), row[:2])
    )[:5]:
        candidates = sorted(
            (round(dtw_distance(query_speeds, speeds), 6), *key)
            for *key, speeds in profiles
            if key[0] != query_key[0]
        )
        expected += [
            (*query_key, rank, *key, pytest.approx(distance))
            for rank, (distance, *key) in enumerate(candidates[:10], 1)
        ]
    assert collect_tuples(
        searching.similar_speed_profiles(spark, awkward_dir)
    ) == sorted(expected, key=lambda row: row[:3])
