"""Exact top-k inner product search over an M-tree whose pages are stored as table rows.

The bounded-size root page routes each vector to a *cell*. Each cell is split into enough subtrees for each to fit
in one task. A query first searches one subtree of its nearest cell. The k-th hit there sets its pruning threshold
(the ``bar_score`` and ``bar_id`` columns), and the query is then sent only to cells whose covering radius allows a
better hit. Vectors added later form new subtrees in their cells, so existing pages are never rebuilt.

If the vectors are not clustered, the bounds prune nothing and every block of queries searches every subtree.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from drivelake.llm import mtree
from drivelake.llm.buffers import to_list_array, expand_runs
from drivelake.llm.mtree import (
    NO_ID,
    NO_SCORE,
    Page,
    BestFirstSearch,
    bulk_load,
    pairwise_distances,
    score_upper_bounds,
)
from drivelake.operators.ordering import top_n_per_group
from drivelake.session import as_scratch_table, run_with_metrics

MAX_CELLS = 1024
MIN_TREE_ROWS = 1024
MAX_TREE_ROWS = 1 << 15

# Target limit on the number of elements in any matrix (vectors, distances or queues) within a task.
MAX_MATRIX_ELEMENTS = 1 << 22

_TREE_KEYS = ("cell", "tree")
_ENTRY_FIELDS = Page._fields[1:]
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_PAGES_SCHEMA = (
    "cell BIGINT, tree BIGINT, page BIGINT, tree_radius DOUBLE, is_leaf BOOLEAN, refs ARRAY<BIGINT>, "
    "vectors ARRAY<BIGINT>, parent_distances ARRAY<DOUBLE>, radii ARRAY<DOUBLE>, longest ARRAY<DOUBLE>"
)


def to_fixed_point(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to floor(scale * x) so scores are exact. Null if any component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _deduplicate_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id, vector or component, and keep the greatest vector for each id."""
    typed_df = rows.select(col(key).cast("long"), col("vector").cast("array<bigint>"))
    valid_df = typed_df.filter(
        col(key).isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy(key).agg(F.max("vector").alias("vector"))


class _VectorSet(NamedTuple):
    """Materialised vectors to index, with their row count and maximum dimension; both are at least 1."""

    rows: DataFrame
    size: int
    width: int

    @classmethod
    def of(cls, valid_df: DataFrame) -> Self:
        rows, metrics = run_with_metrics(
            as_scratch_table, valid_df, size=F.count("*"), width=F.max(F.size("vector"))
        )
        return cls(rows, max(metrics["size"], 1), metrics["width"] or 1)

    def tree_rows(self, width: int) -> int:
        """Return the target number of vectors per subtree when they are padded to ``width``."""
        rows_per_task = max(
            self.size // self.rows.sparkSession.sparkContext.defaultParallelism,
            MIN_TREE_ROWS,
        )
        return min(rows_per_task, MAX_TREE_ROWS, MAX_MATRIX_ELEMENTS // width + 1)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to ``width``."""
    rows, columns = expand_runs(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def _lookup_by_cell(numbers: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, numbers))})[int(cell)]")


def _aggregate_by_cell(rows: DataFrame, cells: int, *agg_exprs: str) -> np.ndarray:
    """Collect a matrix with one row per aggregate and one column per cell. Cells with no rows get 0."""
    result = np.zeros((len(agg_exprs), cells))
    for cell, *values in rows.groupBy("cell").agg(*map(expr, agg_exprs)).collect():
        result[:, cell] = values
    return result


def _make_router_udf(
    routers: np.ndarray, route_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build a UDF that calls ``route_fn`` with each block of vectors, their router distances and any extra columns."""
    block_size = max(MAX_MATRIX_ELEMENTS // max(routers.shape), 1)

    def route_batch(vectors: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(vectors), block_size):
            block = _to_padded_matrix(
                vectors.slice(start, block_size), routers.shape[1]
            )
            extra_args = [
                column.slice(start, block_size).to_numpy() for column in extra_columns
            ]
            results.append(
                route_fn(block, pairwise_distances(block, routers), *extra_args)
            )
        return pa.concat_arrays(results)

    return arrow_udf(route_batch, result_type)


def _with_nearest_cell(rows: DataFrame, routers: np.ndarray) -> DataFrame:
    nearest_cell_udf = _make_router_udf(
        routers, lambda _, distances: pa.array(distances.argmin(axis=1)), "long"
    )
    return rows.withColumn("cell", nearest_cell_udf("vector"))


def _bulk_load_tree(
    routers: np.ndarray, page_entries: int, members: pa.Table
) -> pa.Table:
    members = members.sort_by("vec_id")
    cell, tree = (members[name][0].as_py() for name in _TREE_KEYS)
    vectors = _to_padded_matrix(members["vector"], routers.shape[1])
    pages = bulk_load(
        members["vec_id"].to_numpy(), vectors, routers[cell], page_entries
    )
    tree_metadata = {
        "cell": cell,
        "tree": tree,
        "tree_radius": pairwise_distances(vectors, routers[[cell]]).max(),
    }
    columns = {
        name: np.full(len(pages), value) for name, value in tree_metadata.items()
    }
    is_leaf, *fields = zip(*pages)
    for name, arrays in zip(_ENTRY_FIELDS, fields):
        columns[name] = to_list_array(
            np.concatenate(arrays, axis=None),
            np.array([array.size for array in arrays]),
        )
    return pa.table({**columns, "page": np.arange(len(pages)), "is_leaf": is_leaf})


def _build_subtrees(
    members: _VectorSet, routers: np.ndarray, existing_counts: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Build subtrees numbered after each cell's existing ones. Return their materialised pages and count per cell."""
    assigned = _with_nearest_cell(members.rows, routers)
    cell_sizes = _aggregate_by_cell(assigned, len(routers), "count(*)")[0].astype(
        np.int64
    )
    new_counts = cell_sizes // members.tree_rows(routers.shape[1]) + (cell_sizes > 0)
    tree = _lookup_by_cell(existing_counts) + pmod(
        xxhash64("vec_id"), _lookup_by_cell(new_counts)
    )
    grouped = assigned.withColumn("tree", tree).groupBy(*_TREE_KEYS)
    load = partial(_bulk_load_tree, routers, mtree.PAGE_ENTRIES)
    return (
        as_scratch_table(
            grouped.applyInArrow(lambda group: load(group), _PAGES_SCHEMA)
        ),
        new_counts,
    )


def _compute_cell_bounds(pages: DataFrame, cells: int) -> np.ndarray:
    """Return each cell's covering radius and maximum vector norm."""
    return _aggregate_by_cell(
        pages.filter("page = 0"), cells, "max(tree_radius)", "max(array_max(longest))"
    )


def _pad_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    return (
        vectors
        if vectors.shape[1] >= width
        else np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    )


def _read_pages(stored: pa.Table, width: int) -> list[Page]:
    stored, pages = stored.sort_by("page"), []
    for is_leaf, *entry_fields in zip(*stored.select(Page._fields).columns):
        refs, vectors, *bounds = (entries.values.to_numpy() for entries in entry_fields)
        pages.append(
            Page(
                is_leaf.as_py(),
                refs,
                _pad_vectors(vectors.reshape(len(refs), -1), width),
                *bounds,
            )
        )
    return pages


def _search_tree(
    routers: np.ndarray,
    top_k: int,
    skip_own_id: bool,
    stored: pa.Table,
    asked: pa.Table,
) -> pa.Table:
    """Search one subtree and return the hits that beat each query's pruning threshold."""
    pages = _read_pages(stored, routers.shape[1])
    query_ids = asked["query_id"].to_numpy()
    threshold_scores, threshold_ids = (
        asked[name].to_numpy()[:, None] for name in ("bar_score", "bar_id")
    )
    scores = threshold_scores.repeat(top_k, axis=1)
    ids = threshold_ids.repeat(top_k, axis=1)
    step = max(MAX_MATRIX_ELEMENTS // max(len(pages), routers.shape[1]), 1)
    for start in range(0, asked.num_rows if pages else 0, step):
        block = slice(start, start + step)
        queries = _to_padded_matrix(
            asked["vector"].slice(start, step), routers.shape[1]
        )
        search = BestFirstSearch(
            pages,
            queries,
            scores[block],
            ids[block],
            query_ids[block] if skip_own_id else None,
        )
        search.run(routers[stored["cell"][0].as_py()])
    is_hit = (scores != threshold_scores) | (ids != threshold_ids)
    return pa.table(
        {
            "query_id": query_ids[is_hit.nonzero()[0]],
            "vec_id": ids[is_hit],
            "score": scores[is_hit],
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree index; see :meth:`build`. Each cell has a router, covering radius, maximum norm and subtree count."""

    routers: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    trees: np.ndarray
    pages: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame) -> Self:
        """Index rows with an integer ``vec_id`` and an integer ``vector``, such as :func:`to_fixed_point` returns.

        Rows with a null id, vector or component are dropped, and other columns are ignored. Rows are deduplicated
        by id, keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded.
        """
        rows, count, width = members = _VectorSet.of(
            _deduplicate_valid_vectors(vectors, "vec_id")
        )
        num_cells = min(
            -(-count // members.tree_rows(width)),
            MAX_CELLS,
            MAX_MATRIX_ELEMENTS // width + 1,
        )

        sample_key = pmod(xxhash64("vec_id", lit("router")), lit(count))
        sample = (
            rows.filter(sample_key < 2 * num_cells + 32)
            .orderBy(sample_key, "vec_id")
            .limit(num_cells)
            .toArrow()
        )
        routers = (
            _to_padded_matrix(sample["vector"], width)
            if sample.num_rows
            else np.zeros((1, width), np.int64)
        )
        pages, tree_counts = _build_subtrees(
            members, routers, np.zeros(len(routers), np.int64)
        )
        return cls(
            routers,
            *_compute_cell_bounds(pages, len(routers)),
            np.maximum(tree_counts, 1),
            pages,
        )

    def extended(self, vectors: DataFrame) -> Self:
        """Return a new index with these rows added, cleaned as in :meth:`build`. Existing ids keep their old vectors.

        The cells are reused and their radii grow as needed; only the ids are read from existing pages. Results stay
        exact, but after many small extensions or a shift in distribution, a fresh :meth:`build` searches faster.
        """
        existing_ids = self.pages.filter("is_leaf").select(
            explode("refs").alias("vec_id")
        )
        members = _VectorSet.of(
            _deduplicate_valid_vectors(vectors, "vec_id").join(
                existing_ids, "vec_id", "anti"
            )
        )
        routers = _pad_vectors(self.routers, members.width)
        pages, new_counts = _build_subtrees(members, routers, self.trees)
        bounds = np.maximum(
            [self.radii, self.longest], _compute_cell_bounds(pages, len(routers))
        )
        return type(self)(
            routers, *bounds, self.trees + new_counts, self.pages.union(pages)
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The root page is written last, so an interrupted save cannot be loaded."""
        self.pages.write.parquet(f"{folder}/pages")
        cell_stats = {
            "radius": self.radii,
            "longest": self.longest,
            "trees": self.trees,
        }
        root_page = pa.table(
            {
                "cell": np.arange(len(self.routers)),
                "router": list(self.routers),
                **cell_stats,
            }
        )
        self.pages.sparkSession.createDataFrame(root_page).coalesce(1).write.parquet(
            f"{folder}/cells"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by :meth:`save`. Only the root page, at most ``MAX_CELLS`` rows, is read eagerly."""
        root_page = spark.read.parquet(f"{folder}/cells").toArrow().sort_by("cell")
        routers = _to_padded_matrix(root_page["router"], len(root_page["router"][0]))
        cell_stats = (
            root_page[name].to_numpy() for name in ("radius", "longest", "trees")
        )
        return cls(
            routers,
            *cell_stats,
            spark.read.schema(_PAGES_SCHEMA).parquet(f"{folder}/pages"),
        )

    def search(
        self, queries: DataFrame, top_k: int = 5, skip_own_id: bool = False
    ) -> DataFrame:
        """Return each query's ``top_k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has a ``query_id`` and a ``vector``, cleaned as in :meth:`build`. Ties go to the smaller ``vec_id``.
        With ``skip_own_id``, the vector with the query's own id is excluded. An index with fewer than ``top_k``
        vectors returns them all, and an empty index returns no rows. Scores that overflow 64 bits are clamped.
        """
        if top_k < 1:
            raise ValueError(f"top_k must be at least 1, not {top_k}")
        routed = _with_nearest_cell(
            _deduplicate_valid_vectors(queries, "query_id"), self.routers
        )
        routed = as_scratch_table(
            routed.withColumn(
                "tree", pmod(xxhash64("query_id"), _lookup_by_cell(self.trees))
            )
        )
        no_threshold = {"bar_score": lit(NO_SCORE), "bar_id": lit(NO_ID)}
        initial_hits = as_scratch_table(
            self._visit(routed.withColumns(no_threshold), top_k, skip_own_id)
        )

        kth_hit = F.min("score").alias("bar_score"), expr(
            "max_by(vec_id, (-score, vec_id)) AS bar_id"
        )
        thresholds = (
            initial_hits.groupBy("query_id")
            .agg(*kth_hit, F.count("*").alias("hits"))
            .filter(col("hits") == top_k)
        )
        with_thresholds = routed.join(thresholds, "query_id", "left")
        with_thresholds = with_thresholds.withColumns(
            {name: coalesce(name, default) for name, default in no_threshold.items()}
        )
        hits = initial_hits.union(
            self._visit(self._other_trees_in_reach(with_thresholds), top_k, skip_own_id)
        )
        ranked = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], top_k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _other_trees_in_reach(self, with_thresholds: DataFrame) -> DataFrame:
        """Explode each query into one row per unsearched subtree whose cell could beat its pruning threshold."""
        radii, max_norms = self.radii, self.longest

        def find_candidate_cells(
            queries: np.ndarray, distances: np.ndarray, thresholds: np.ndarray
        ) -> pa.Array:
            is_candidate = (
                score_upper_bounds(queries, distances, radii, max_norms)
                >= thresholds[:, None]
            )
            return to_list_array(is_candidate.nonzero()[1], is_candidate.sum(axis=1))

        cells = _make_router_udf(self.routers, find_candidate_cells, "array<long>")(
            "vector", "bar_score"
        )
        return (
            with_thresholds.withColumns({"home": struct(*_TREE_KEYS), "cells": cells})
            .withColumn("cell", explode("cells"))
            .withColumn(
                "tree",
                explode(sequence(lit(0).cast("long"), _lookup_by_cell(self.trees) - 1)),
            )
            .filter(struct(*_TREE_KEYS) != col("home"))
        )

    def _visit(self, routed: DataFrame, top_k: int, skip_own_id: bool) -> DataFrame:
        """Cogroup queries with subtrees and search them.

        Queries are salted into task-sized groups by the ``lane`` column, and each subtree is replicated per salt.
        """
        queries_per_task = min(
            MAX_TREE_ROWS, MAX_MATRIX_ELEMENTS // max(self.routers.shape[1], top_k) + 1
        )
        query_counts = _aggregate_by_cell(routed, len(self.routers), "count(*)")[0]
        num_salts = _lookup_by_cell(
            np.ceil(query_counts / self.trees / queries_per_task).astype(np.int64)
        ).cast("long")
        pages = self.pages.filter(num_salts > 0).withColumn(
            "lane", explode(sequence(lit(0).cast("long"), num_salts - 1))
        )
        salt = pmod(
            xxhash64("query_id", lit("lane")), greatest(num_salts, lit(1))
        ).alias("lane")
        salted_queries = routed.select(
            *_TREE_KEYS, salt, "query_id", "vector", "bar_score", "bar_id"
        )
        search = partial(_search_tree, self.routers, top_k, skip_own_id)
        cogrouped = pages.groupBy(*_TREE_KEYS, "lane").cogroup(
            salted_queries.groupBy(*_TREE_KEYS, "lane")
        )
        return cogrouped.applyInArrow(
            lambda stored, queries: search(stored, queries), _HITS_SCHEMA
        )
