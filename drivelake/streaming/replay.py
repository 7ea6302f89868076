"""Backfill a streaming job by replaying static tables, unchanged, in several batches."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from drivelake.functions.time import epoch_second, from_epoch_second
from drivelake.session import run_concurrently, tuned
from drivelake.streaming.runner import Feed, await_queries

MIN_BATCHES = 3
ROWS_PER_BATCH = 20_000_000_000


def split_by_arrival(
    log_df: DataFrame, rows_per_batch: int = ROWS_PER_BATCH
) -> list[Column]:
    """Return ordered ``loaded_at`` range filters, usable on any log, that split ``log_df`` about evenly."""
    num_batches = max(MIN_BATCHES, log_df.count() // rows_per_batch + 1)
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        log_df.select(
            percentile_approx(epoch_second("loaded_at"), quantiles, 30 * num_batches)
        ).first()[0]
        or []
    )
    lower_bound_filters = [
        lit(True),
        *(
            col("loaded_at") >= from_epoch_second(str(boundary))
            for boundary in boundaries
        ),
        lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(lower_bound_filters)
    ]


def split_by_hash(column: str, num_batches: int = MIN_BATCHES) -> list[Column]:
    """Return filters that hash-partition a table on ``column`` into unordered batches of roughly equal size."""
    return [
        pmod(xxhash64(column), lit(num_batches)) == index
        for index in range(num_batches)
    ]


def replay(
    inputs: Mapping[Feed, DataFrame],
    batch_filters: Sequence[Column],
    start_job: Callable[[], list[StreamingQuery]],
    on_all_delivered: Callable[[], None] | None = None,
) -> None:
    """For each batch filter, publish every input's matching rows to its feed, then run the job to completion."""
    spark = next(iter(inputs)).spark
    staging_tasks = [
        partial(feed.prepare, df.filter(batch_filter))
        for batch_filter in batch_filters
        for feed, df in inputs.items()
    ]
    for batch_number, publish_callbacks in enumerate(
        batched(run_concurrently(spark, *staging_tasks), len(inputs)), 1
    ):
        for publish in publish_callbacks:
            publish()
        if on_all_delivered and batch_number == len(batch_filters):
            on_all_delivered()
        with tuned(spark):
            await_queries(start_job())
