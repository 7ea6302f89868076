"""Saved searches whose results are updated incrementally as new chunk vectors arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from drivelake.functions.vectors import vector_status
from drivelake.operators.neighbours import Ranking, nearest
from drivelake.search.exact import build_vector_queries
from drivelake.session import run_concurrently
from drivelake.sources.store import Store
from drivelake.streaming.runner import AVAILABLE_NOW, MicroBatch, Feed, Trigger, start

_RESULTS_SCHEMA = (
    "query_id BIGINT, top_k INT, rank INT, chunk_id BIGINT, similarity DOUBLE"
)


def standing_search(
    store: Store, vectors: Feed, requests: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the top-k chunks for each request. Score only each batch's new vectors and quarantine invalid ones."""
    table = store["standing_answers"]
    ranking = Ranking(["chunk_id"])
    table.declare(_RESULTS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        status_df = batch.rows.withColumn("reason", vector_status())
        valid_df = status_df.filter("reason = 'ok'").select("chunk_id", "vector")
        candidates_df = nearest(build_vector_queries(requests), valid_df, ranking)
        run_concurrently(
            store.spark,
            lambda: batch.replace(
                table, ranking.rank(table.read().unionByName(candidates_df))
            ),
            lambda: batch.append(
                store.quarantine("standing_answers"), status_df.filter("reason != 'ok'")
            ),
        )

    return [start(store, "standing_answers", vectors.stream(), process_batch, trigger)]


def read_search_results(store: Store) -> DataFrame:
    """Return the current results of the saved searches."""
    return (
        store["standing_answers"]
        .read()
        .selectExpr("query_id AS request_id", "rank", "chunk_id", "similarity")
    )
