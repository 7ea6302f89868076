"""Top-k cosine similarity search. Scores are computed as matrix products within tasks; only top matches become rows.

Queries have ``query_id``, ``top_k`` and ``query_vector`` columns. Candidates have a ``vector`` column; their
other columns are returned along with ``query_id``, ``rank`` and ``similarity``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drivelake.operators.lookup import Lookup
from drivelake.operators.matrices import to_matrix, unit_rows
from drivelake.operators.ordering import top_n_per_group
from drivelake.session import checkpointed

MAX_TOP_K = 50
MAX_BROADCAST_QUERIES = 8192
TILE_ROWS = 16384

_QUERY_COLUMNS = ("query_id", "top_k", "query_vector")
_CANDIDATE_BATCH_SIZE = 1024
_MAX_SCORES_PER_BATCH = 1 << 21
_NO_SIMILARITY = -2.0


@dataclass(frozen=True)
class Ranking:
    """Ranks candidates by similarity rounded to ``places`` decimals, breaking ties on the ``ties`` columns.

    Null vectors have null similarity and rank last. If ``one_per`` is set, candidates are deduplicated on
    that column, keeping the best match. ``decode`` converts a column of stored vectors to a matrix.
    """

    ties: Sequence[str]
    places: int = 9
    one_per: str | None = None
    decode: Callable[[pa.ChunkedArray], np.ndarray] = to_matrix

    def winners(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the top-k matches for each query within this batch of candidates."""
        candidates = candidates.sort_by([(name, "descending") for name in self.ties])
        num_candidates = candidates.num_rows
        query_matrix = unit_rows(to_matrix(queries["query_vector"]))
        has_vector = candidates["vector"].is_valid().to_numpy()
        candidate_matrix = np.zeros((num_candidates, query_matrix.shape[1]))
        if has_vector.any():
            candidate_matrix[has_vector] = unit_rows(
                self.decode(candidates["vector"].drop_null())
            )
        top_k = queries["top_k"].to_numpy()
        matches = []
        batch_size = max(_MAX_SCORES_PER_BATCH // num_candidates, 1)
        for offset in range(0, len(query_matrix), batch_size):
            similarity = query_matrix[offset : offset + batch_size] @ candidate_matrix.T
            similarity[:, ~has_vector] = _NO_SIMILARITY
            query_idx, candidate_idx = self._select(
                similarity, top_k[offset : offset + batch_size], candidates
            )
            matches.append(
                (
                    query_idx + offset,
                    candidate_idx,
                    similarity[query_idx, candidate_idx],
                )
            )
        query_idx, candidate_idx, similarity = (
            np.concatenate(arrays) for arrays in zip(*matches)
        )
        return (
            candidates.drop_columns("vector")
            .take(candidate_idx)
            .append_column("query_id", queries["query_id"].take(query_idx))
            .append_column("top_k", queries["top_k"].take(query_idx))
            .append_column(
                "similarity", pa.array(similarity, mask=~has_vector[candidate_idx])
            )
        )

    def _select(
        self, similarity: np.ndarray, top_k: np.ndarray, candidates: pa.Table
    ) -> tuple:
        # Pack the score and the candidate index into one integer sort key, so the index breaks ties.
        num_candidates = candidates.num_rows
        sort_keys = np.rint(similarity * 10.0**self.places).astype(
            np.int64
        ) * num_candidates + np.arange(num_candidates)
        if self.one_per:
            group_ids = (
                candidates[self.one_per]
                .combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
            )
            group_order = np.argsort(group_ids)
            group_starts = np.flatnonzero(np.diff(group_ids[group_order], prepend=-1))
            sort_keys = np.maximum.reduceat(
                sort_keys[:, group_order], group_starts, axis=1
            )
        max_k = min(int(top_k.max()), sort_keys.shape[1])
        top_keys = np.sort(np.partition(sort_keys, -max_k, axis=1)[:, -max_k:], axis=1)[
            :, ::-1
        ]
        query_idx, rank_idx = np.nonzero(np.arange(max_k) < top_k[:, None])
        return query_idx, top_keys[query_idx, rank_idx] % num_candidates

    def rank(self, scored_df: DataFrame, limit: int = MAX_TOP_K) -> DataFrame:
        """Merge partial results into the global ``top_k`` for each query, capped at ``limit``."""
        order_by = [F.round("similarity", self.places).desc_nulls_last(), *self.ties]
        if self.one_per:
            scored_df = top_n_per_group(
                scored_df, ["query_id", self.one_per], order_by, 1
            ).drop("rank")
        return top_n_per_group(scored_df, ["query_id"], order_by, limit).where(
            "rank <= top_k"
        )


def _scored_schema(candidates: DataFrame) -> StructType:
    passthrough_schema = StructType(list(candidates.drop("vector").schema.toNullable()))
    return (
        passthrough_schema.add("query_id", "long")
        .add("top_k", "integer")
        .add("similarity", "double")
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    ranking: Ranking,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the exact nearest neighbours of each query.

    Up to ``max_broadcast`` queries are broadcast, so the candidates are scanned once and never shuffled.
    Larger query sets fall back to tiled scoring.
    """
    query_table = queries.select(*_QUERY_COLUMNS).limit(max_broadcast + 1).toArrow()
    if query_table.num_rows > max_broadcast:
        single_cell_queries = checkpointed(
            queries.withColumn("cells", array(lit(0).cast("long")))
        )
        single_cell_candidates = checkpointed(
            candidates.withColumn("cell", lit(0).cast("long"))
        )
        return ranking.rank(
            score_in_cells(single_cell_queries, single_cell_candidates, ranking)
        )
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(query_table)
    # Scoring holds several float64 copies of the candidates, so batch them to limit memory. A large query set
    # uses comparable memory anyway and adds overhead per batch, so scale the batch size with it.
    batch_size = max(_CANDIDATE_BATCH_SIZE, 4 * query_table.num_rows)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(
                0, batch.num_rows if broadcast_queries.value.num_rows else 0, batch_size
            ):
                yield from ranking.winners(
                    broadcast_queries.value, pa.table(batch.slice(offset, batch_size))
                ).to_batches()

    return ranking.rank(
        candidates.mapInArrow(score_batches, _scored_schema(candidates))
    )


def score_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    ranking: Ranking,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Score each query against candidates whose ``cell`` is in its ``cells``, as input to :meth:`Ranking.rank`.

    The queries and candidates of a large cell are split into tiles of about ``tile_rows`` rows to bound the
    number of vectors per task. Both inputs are scanned twice, so they should be materialised or checkpointed.
    """
    probes = queries.select(*_QUERY_COLUMNS, explode("cells").alias("cell"))
    cell_members = probes.selectExpr("cell", "true AS asks").unionByName(
        candidates.selectExpr("cell", "false AS asks")
    )
    tile_counts = Lookup(
        cell_members.groupBy("cell")
        .agg(
            expr(f"ceil(count_if(asks) / {tile_rows}) AS _rows"),
            expr(f"ceil(count_if(NOT asks) / {tile_rows}) AS _columns"),
        )
        .where("_rows > 0 AND _columns > 0"),
        ["cell"],
    )
    candidate_data = candidates.drop("cell")
    candidate_cols = candidate_data.columns
    tiled_queries = tile_counts.join(probes).selectExpr(
        "cell",
        "pmod(xxhash64(query_id), _rows) AS _row",
        "explode(sequence(0L, _columns - 1)) AS _column",
        *_QUERY_COLUMNS,
    )
    tiled_candidates = tile_counts.join(candidates).selectExpr(
        "cell AS _cell",
        "explode(sequence(0L, _rows - 1)) AS _row",
        f"pmod(xxhash64({', '.join(ranking.ties)}), _columns) AS _column",
        *candidate_cols,
    )
    schema = _scored_schema(candidate_data)
    empty_result = to_arrow_schema(schema).empty_table()

    def score_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return (
            ranking.winners(query_tile, candidate_tile.select(candidate_cols))
            if query_tile.num_rows and candidate_tile.num_rows
            else empty_result
        )

    cogrouped = tiled_queries.groupBy("cell", "_row", "_column").cogroup(
        tiled_candidates.groupBy("_cell", "_row", "_column")
    )
    return cogrouped.applyInArrow(score_tile, schema)
