"""Approximate nearest neighbour search with an inverted file (IVF) index of cells around k-means centroids.

A query scores only the cells with the nearest centroids. The number of probes needed depends on how the
vectors cluster, so it is tuned at build time. A single level of at most 1,024 cells handles a few million
vectors. Beyond that, cells are split recursively and queries use beam search through the levels, so the
cost per query stays roughly constant and only the top level is ever collected to the driver.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from drivelake.functions.vectors import is_valid_vector
from drivelake.operators.kmeans import refine_centres
from drivelake.operators.lookup import Lookup
from drivelake.operators.matrices import to_lists, to_matrix, unit_rows
from drivelake.operators.neighbours import MAX_TOP_K, Ranking, nearest, score_in_cells
from drivelake.operators.ordering import top_n_per_group
from drivelake.schemas import VECTOR_SIZE
from drivelake.session import (
    as_scratch_table,
    checkpointed,
    run_concurrently,
    run_with_metrics,
)
from drivelake.sources.store import Store

TARGET_RECALL = 0.98

_CHUNK_RANKING = Ranking(["chunk_id"])
_CHILD_RANKING = Ranking(["child"])
_ROUNDED_SIMILARITY = f"round(similarity, {_CHUNK_RANKING.places}) AS similarity"
_SMALL_INDEX_CELLS = 64
_MAX_DEPTH = 5
_MAX_LISTED_CELLS = 10_000
_TRAINING_ROWS_PER_CELL = 32
_TRAINING_STEPS = 8
_TUNING_QUERIES = 200
_TUNING_NEIGHBOURS = 10
_MIN_TUNING_BEAM = 6
_MAX_BLOCK_CELLS = 16
_ROUTING_BATCH_SIZE = 256
_FINGERPRINT = "concat(hex(xxhash64(vector)), '-', hex(xxhash64(1, vector)))"
# Larger than any top_k. Cells are never empty, so beam search always yields enough candidates.
_MIN_BEAM = 64


class _TopLevelCells:
    """In-memory copy of the top-level cells, of which there are at most ``CellIndex.fan_out``."""

    def __init__(self, centroids: DataFrame):
        table = centroids.toArrow().sort_by("child")
        self.cells = table["child"].to_numpy()
        self.sizes = (
            table["size"].to_numpy()
            if "size" in table.column_names
            else np.ones_like(self.cells)
        )
        directions = (
            unit_rows(to_matrix(table["vector"]))
            if table.num_rows
            else np.empty((0, VECTOR_SIZE))
        )
        self.directions = directions.astype(np.float32)

    def nearest_first(self, vectors: pa.Array) -> np.ndarray:
        """Return the indices of all cells for each vector, sorted from nearest to farthest."""
        return np.argsort(-(to_matrix(vectors) @ self.directions.T), axis=1)

    def enter(self, queries: DataFrame, probes: int) -> DataFrame:
        """Set ``cells`` to the nearest ``probes`` cells, adding more until they contain ``4 * top_k`` vectors."""

        def route_batch(vectors: pa.Array, top_k: pa.Array) -> pa.Array:
            order = self.nearest_first(vectors)
            preceding_rows = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
            is_probed = (np.arange(len(self.cells)) < probes) | (
                preceding_rows < 4 * top_k.to_numpy()[:, None]
            )
            offsets = np.concatenate([[0], np.cumsum(is_probed.sum(axis=1))]).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, self.cells[order[is_probed]])

        @arrow_udf(ArrayType(LongType()))
        def find_nearest_cells(vectors: pa.Array, top_k: pa.Array) -> pa.Array:
            # Route in small batches: the vector-by-cell matrices for a full Arrow batch would take hundreds of MB.
            batches = (
                slice(i, i + _ROUTING_BATCH_SIZE)
                for i in range(0, len(vectors), _ROUTING_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [route_batch(vectors[batch], top_k[batch]) for batch in batches]
            )

        return queries.withColumn("cells", find_nearest_cells("query_vector", "top_k"))


def _sample_tuning_queries(
    members: DataFrame, num_members: int
) -> tuple[pa.Table, pa.Table]:
    """Return a bounded sample of members as queries, and each query's ten exact neighbours with their ``cell``."""
    sample = members.sample(min(1.0, _TUNING_QUERIES / num_members), seed=0).limit(
        2 * _TUNING_QUERIES
    )
    queries = _to_queries(sample, _TUNING_NEIGHBOURS + 1).toArrow()
    exact_hits = nearest(
        members.sparkSession.createDataFrame(queries), members, _CHUNK_RANKING
    )
    return (
        queries,
        exact_hits.filter("similarity < 0.999999")
        .select("query_id", "chunk_id", "cell")
        .toArrow(),
    )


def _tune_probes(
    top_level: _TopLevelCells, queries: pa.Table, ground_truth: pa.Table
) -> int:
    """Return the number of probes needed to reach ``TARGET_RECALL`` on the tuning queries."""
    query_indices = pc.index_in(ground_truth["query_id"], queries["query_id"])
    probe_order = top_level.cells[
        top_level.nearest_first(queries["query_vector"].take(query_indices))
    ]
    probes_needed = (
        np.argmax(probe_order == ground_truth["cell"].to_numpy()[:, None], axis=1) + 1
    )
    return math.ceil(np.quantile(probes_needed, TARGET_RECALL))


def _tune_beam_width(
    top_level: _TopLevelCells,
    sublevels: list[DataFrame],
    members: DataFrame,
    queries: pa.Table,
    ground_truth: pa.Table,
    probes: int,
) -> tuple[int, float]:
    """Return the required beam width (cells retained per level) and the recall it achieves.

    Beam search has the same recall loss budget as the top level. A beam that prunes no cells loses no
    neighbours, so the loop terminates.
    """
    spark = members.sparkSession
    expected = broadcast(spark.createDataFrame(ground_truth.drop_columns("cell")))
    expected = checkpointed(
        members.join(expected, "chunk_id").select("query_id", "cell")
    )
    top_routed, beam_width = (
        checkpointed(top_level.enter(spark.createDataFrame(queries), probes)),
        _MIN_TUNING_BEAM,
    )
    while True:
        routed = reduce(
            lambda acc, level: checkpointed(_descend_level(acc, level, beam_width)),
            sublevels,
            top_routed,
        )
        recall = expected.join(routed, "query_id").filter(
            "array_contains(cells, cell)"
        ).count() / len(ground_truth)
        if recall >= TARGET_RECALL**2:
            return beam_width, recall
        if beam_width >= sublevels[-1].count():
            raise RuntimeError(
                f"Even a descent into every cell reaches only {recall:.0%} of the true neighbours"
            )
        beam_width *= 2


def _min_external_probes(top_level: _TopLevelCells) -> int:
    """Return the minimum probes for external queries, which may fall between cells where there are no members."""
    return math.isqrt(len(top_level.cells)) + 3


@dataclass(frozen=True)
class CellIndex:
    """An IVF index persisted in a store. Cells target ``cell_rows`` vectors and have at most ``fan_out`` children.

    The index is a single table, so it can be replaced atomically. The table has one ``level`` per tier of
    centroids (``cell``, ``child``, ``vector``, ``size``), one for the members (``cell``, ``chunk_id``, ``vector``)
    and a final one for their duplicates (``original``, ``chunk_id``, ``can_rank``).
    """

    store: Store
    cell_rows: int = 1024
    fan_out: int = 1024

    def build(self, vectors: DataFrame) -> None:
        """Index each distinct valid vector as a member under its lowest id, and record the rest as duplicates."""
        valid = vectors.filter(is_valid_vector()).selectExpr(
            "chunk_id", "vector", f"{_FINGERPRINT} AS fingerprint"
        )
        aggs = F.min("chunk_id").alias("chunk_id"), count("*").alias("n")
        distinct, duplicate_count = valid.groupBy("fingerprint", "vector").agg(
            *aggs
        ), expr("count_if(n > 1)")
        distinct, metrics = run_with_metrics(
            as_scratch_table, distinct, count=count("*"), copied=duplicate_count
        )
        members = distinct.selectExpr("0L AS cell", "chunk_id", "vector")
        (tree, metadata), duplicates = run_concurrently(
            self.store.spark,
            partial(self._grow_tree, members, metrics["count"]),
            lambda: [_copies(valid, distinct)] if metrics["copied"] else [],
        )
        entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                df.withColumn("level", lit(level))
                for level, df in enumerate(tree + duplicates)
            ),
        )
        self.store["cell_index"].replace(
            entries, depth=len(tree) - 1, has_copies=bool(duplicates), **metadata
        )

    def _grow_tree(
        self, members: DataFrame, num_members: int
    ) -> tuple[list[DataFrame], dict[str, float]]:
        """Return the tree (each level's centroids, then the assigned members) and the tuned search parameters."""
        # Probing one more cell costs as much as scoring a thousand vectors, so favour larger cells early on.
        cell_rows = min(
            self.cell_rows,
            max(math.isqrt(num_members) + 1, num_members // _SMALL_INDEX_CELLS),
        )
        centroids, members, max_size = self._split_cells(
            members.withColumn("size", lit(num_members)), cell_rows, level=0
        )
        top_level = _TopLevelCells(centroids)
        queries, ground_truth = (
            _sample_tuning_queries(members, num_members) if num_members else (None, [])
        )
        member_probes = (
            _tune_probes(top_level, queries, ground_truth)
            if len(ground_truth)
            else _min_external_probes(top_level)
        )
        metadata = {
            "probes": max(member_probes, _min_external_probes(top_level)),
            "member_probes": member_probes,
        }

        levels = [centroids]
        while max_size > 8 * self.cell_rows and len(levels) < _MAX_DEPTH:
            cell_sizes = Lookup(centroids.selectExpr("child AS cell", "size"), ["cell"])
            centroids, members, max_size = self._split_cells(
                cell_sizes.join(members), cell_rows, len(levels)
            )
            levels.append(centroids)

        if len(levels) > 1 and len(ground_truth):
            tuning_result = _tune_beam_width(
                top_level, levels[1:], members, queries, ground_truth, member_probes
            )
            metadata["member_beam"], metadata["member_recall"] = tuning_result
        return [*levels, members], metadata

    def _split_cells(
        self, members: DataFrame, cell_rows: int, level: int
    ) -> tuple[DataFrame, DataFrame, int]:
        """Split every cell into child cells. ``members`` must have a ``size`` column with the size of their cell.

        Returns the centroids of the non-empty children, the reassigned members, and the largest child's size.
        """
        centroids = self._train_centres(members, cell_rows, level)
        member_queries = _to_queries(members, 0, array("cell").alias("cells"))
        if level == 0:
            assigned = _TopLevelCells(centroids).enter(member_queries, probes=1)
        else:
            assigned = _descend_level(member_queries, centroids, width=1)
        members = as_scratch_table(
            assigned.selectExpr(
                "cells[0] AS cell", "query_id AS chunk_id", "query_vector AS vector"
            )
        )
        sizes = members.groupBy(col("cell").alias("child")).agg(
            count("*").alias("size")
        )
        centroids, metrics = run_with_metrics(
            checkpointed, centroids.join(sizes, "child"), largest=F.max("size")
        )
        return centroids, members, metrics["largest"] or 0

    def _train_centres(
        self, members: DataFrame, cell_rows: int, level: int
    ) -> DataFrame:
        """Train child centroids for every cell. Each cell is trained within one task, on a bounded sample."""
        fan_out = self.fan_out

        def train_cell(sample: pa.Table) -> pa.Table:
            cell = sample["cell"][0].as_py()
            num_children = sample["children"][0].as_py()
            points = unit_rows(to_matrix(sample.sort_by("lot")["vector"])).astype(
                np.float32
            )
            centroids = refine_centres(points, points[:num_children], _TRAINING_STEPS)
            children = cell * fan_out + np.arange(len(centroids))
            return pa.table(
                {
                    "cell": np.full_like(children, cell),
                    "child": children,
                    "vector": to_lists(centroids),
                }
            )

        return checkpointed(
            members.withColumn(
                "children", expr(f"least(ceil(size / {cell_rows}), {fan_out})")
            )
            .withColumn("lot", xxhash64("chunk_id", lit(level)))
            .filter(f"pmod(lot, size) < {_TRAINING_ROWS_PER_CELL} * (children + 1)")
            .groupBy("cell")
            .applyInArrow(train_cell, "cell BIGINT, child BIGINT, vector ARRAY<FLOAT>")
        )

    def search(self, queries: DataFrame, probes: int | None = None) -> DataFrame:
        """Return each request's top-k chunks from ``probes`` top-level cells (default: the value tuned at build)."""
        hits = _CHUNK_RANKING.rank(self._score(queries, probes))
        return hits.selectExpr(
            "query_id AS request_id", "rank", "chunk_id", _ROUNDED_SIMILARITY
        )

    def neighbours(
        self, vectors: DataFrame, k: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of every chunk with a valid vector, excluding the chunk itself."""
        if not 1 <= k <= MAX_TOP_K:
            raise ValueError(f"A chunk can have 1 to {MAX_TOP_K} neighbours, not {k}")
        queries = _to_queries(vectors.filter(is_valid_vector()), k + 1)
        metadata = (
            self.store["cell_index"].snapshot().notes if k <= _TUNING_NEIGHBOURS else {}
        )
        beam_width = metadata.get("member_beam") and max(metadata["member_beam"], k + 1)
        scored = self._score(
            queries, probes or metadata.get("member_probes"), beam_width, in_blocks=True
        )
        hits = _CHUNK_RANKING.rank(scored.filter("chunk_id != query_id"), k)
        return hits.selectExpr(
            "query_id AS chunk_id",
            "rank",
            "chunk_id AS neighbour_id",
            _ROUNDED_SIMILARITY,
        )

    def _score(
        self,
        queries: DataFrame,
        probes: int | None,
        beam_width: int | None = None,
        in_blocks: bool = False,
    ) -> DataFrame:
        """Route each query to its leaf cells and return the top chunks per cell, unranked.

        A query is shuffled once per probed cell. When it probes a large fraction of the cells, ``in_blocks``
        groups cells with consecutive ids into blocks, so that it is shuffled only once per block.
        """
        table = self.store["cell_index"]
        entries = table.read()
        metadata = table.snapshot().notes
        *centroids, members, duplicates = (
            entries.filter(col("level") == i) for i in range(metadata["depth"] + 2)
        )
        probes = probes or metadata["probes"]
        top_level = _TopLevelCells(centroids[0])
        routed = as_scratch_table(top_level.enter(queries, probes))
        for sublevel in centroids[1:]:
            routed = as_scratch_table(
                _descend_level(
                    routed, sublevel, beam_width or max(_MIN_BEAM, 2 * probes)
                )
            )
        # Members are sorted by cell, so pushing down a short IN list lets the scan skip all other cells.
        cell_ids = (
            routed.select(explode("cells"))
            .distinct()
            .limit(_MAX_LISTED_CELLS + 1)
            .toArrow()[0]
            .to_pylist()
        )
        if 0 < len(cell_ids) <= _MAX_LISTED_CELLS:
            members = members.filter(f"cell IN ({', '.join(map(str, cell_ids))})")
        if (
            in_blocks
            and (
                block_size := _MAX_BLOCK_CELLS
                * probes
                // max(len(top_level.cells), probes)
            )
            > 1
        ):
            routed = routed.withColumn(
                "cells",
                expr(
                    f"array_distinct(transform(cells, cell -> cell div {block_size}))"
                ),
            )
            members = members.withColumn("cell", expr(f"cell div {block_size}"))
        scored = score_in_cells(
            routed, members.select("cell", "chunk_id", "vector"), _CHUNK_RANKING
        )
        return (
            _expand_duplicates(scored, duplicates) if metadata["has_copies"] else scored
        )


def _copies(valid: DataFrame, distinct: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original`` member. ``can_rank`` flags the lowest ids, which alone can be hits."""
    originals = Lookup(
        distinct.filter("n > 1").selectExpr("fingerprint", "chunk_id AS original"),
        ["fingerprint"],
    )
    duplicates = (
        originals.join(valid.drop("vector"))
        .filter("chunk_id != original")
        .select("original", "chunk_id")
    )
    duplicates = as_scratch_table(duplicates)
    rankable = top_n_per_group(
        duplicates, ["original"], ["chunk_id"], MAX_TOP_K
    ).selectExpr("chunk_id", "true AS can_rank")
    return duplicates.join(rankable, "chunk_id", "left")


def _expand_duplicates(scored: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Explode each hit into the member itself and up to ``top_k`` of its duplicates."""
    id_lists = (
        duplicates.filter("can_rank")
        .groupBy("original")
        .agg(expr("to_json(sort_array(collect_list(chunk_id)))"))
    )
    duplicate_ids = (
        "coalesce(slice(from_json(copies, 'ARRAY<BIGINT>'), 1, top_k), array())"
    )
    joined = Lookup(id_lists.toDF("chunk_id", "copies"), ["chunk_id"]).join(
        scored, "left"
    )
    return joined.withColumn(
        "chunk_id", expr(f"explode(array_append({duplicate_ids}, chunk_id))")
    ).drop("copies")


def recall(approx_hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Compute recall per request. ``true_hits`` counts approximate hits at least as similar as the last exact hit."""
    thresholds = exact_hits.groupBy("request_id").agg(
        count("*").alias("wanted"), F.min("similarity").alias("bar")
    )
    return (
        thresholds.join(approx_hits, "request_id", "left")
        .groupBy("request_id", "wanted")
        .agg(expr("count_if(similarity >= bar - 1e-6) AS true_hits"))
        .withColumn("recall", expr("true_hits / wanted"))
    )


def _to_queries(df: DataFrame, top_k: int, *extra_cols: Column) -> DataFrame:
    return df.select(
        *map(
            expr,
            ["chunk_id AS query_id", f"{top_k} AS top_k", "vector AS query_vector"],
        ),
        *extra_cols,
    )


def _descend_level(queries: DataFrame, centroids: DataFrame, width: int) -> DataFrame:
    """Replace each query's ``cells`` with their ``width`` nearest children."""
    candidates = centroids.select("cell", "child", "vector")
    scored = score_in_cells(
        queries.withColumn("top_k", lit(width)), candidates, _CHILD_RANKING
    )
    children = (
        _CHILD_RANKING.rank(scored, width)
        .groupBy("query_id")
        .agg(collect_list("child").alias("cells"))
    )
    return queries.drop("cells").join(children, "query_id")
