"""Lag/lead and run detection (gaps and islands) for time series, partitioned into time blocks.

A series is never sorted as a whole: each window partition covers one hour of one key. Rows near a block
boundary are either replicated into the adjacent block or merged across blocks in a second step.
Inputs must have one row per key and timestamp.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from drivelake.functions.time import epoch_second

BLOCK_COLUMN = "time_block"
OWN_BLOCK_COLUMN = "own_block"
BLOCK_S = 3600

MergeFunction = Callable[[str], Column]


def explode_overlapping_blocks(
    df: DataFrame,
    epoch_s: Column,
    look_back_s: int,
    look_ahead_s: int = 0,
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Replicate each row into every block whose window needs it. ``OWN_BLOCK_COLUMN`` flags the copy to output."""
    blocks = sequence(
        floor((epoch_s - look_ahead_s) / block_s),
        floor((epoch_s + look_back_s) / block_s),
    )
    return df.withColumn(BLOCK_COLUMN, explode(blocks)).withColumn(
        OWN_BLOCK_COLUMN, col(BLOCK_COLUMN) == floor(epoch_s / block_s)
    )


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    look_back_s: int = 0,
    look_ahead_s: int = 0,
    time: str = "ts",
) -> DataFrame:
    """Add window columns that depend only on rows within ``look_back_s`` and ``look_ahead_s`` seconds.

    ``time`` names a timestamp or epoch-second column. The window may include rows outside these bounds, so
    callers must check the time difference. The result keeps ``BLOCK_COLUMN``, so a subsequent
    :func:`find_runs` can reuse the partitioning without a shuffle.
    """
    epoch_s = col(time) if dict(df.dtypes)[time] == "bigint" else epoch_second(time)
    blocked_df = explode_overlapping_blocks(df, epoch_s, look_back_s, look_ahead_s)
    return (
        blocked_df.withColumns(
            dict(build_columns(Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(time)))
        )
        .filter(OWN_BLOCK_COLUMN)
        .drop(OWN_BLOCK_COLUMN)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], within_s: int
) -> DataFrame:
    """Add the previous row's ``columns`` as ``last_<name>``, using :func:`with_bounded_window`.

    The first of ``columns`` must be the time column.
    """

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"last_{name}": lag(name).over(window) for name in columns}

    return with_bounded_window(
        df, keys, lag_columns, look_back_s=within_s, time=columns[0]
    )


def with_next(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], within_s: int
) -> DataFrame:
    """Add the next row's ``columns`` as ``next_<name>``, using :func:`with_bounded_window`.

    The first of ``columns`` must be the time column.
    """

    def lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"next_{name}": lead(name).over(window) for name in columns}

    return with_bounded_window(
        df, keys, lead_columns, look_ahead_s=within_s, time=columns[0]
    )


def _with_block(df: DataFrame) -> DataFrame:
    return (
        df
        if BLOCK_COLUMN in df.columns
        else df.withColumn(BLOCK_COLUMN, floor(epoch_second() / BLOCK_S))
    )


def repartition_by_block(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add ``BLOCK_COLUMN`` and repartition by it and ``keys``, so later operations on them need no further shuffle."""
    return _with_block(df).repartition(num_partitions, BLOCK_COLUMN, *keys)


def with_neighbours(df: DataFrame, keys: Sequence[str], point: Column) -> DataFrame:
    """Add the ``point`` struct of the adjacent rows as ``previous`` and ``following``, regardless of the time gap."""
    block_window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy("ts")
    key_window = Window.partitionBy(*keys).orderBy("ts")
    neighbours_df = _with_block(df).withColumns(
        {
            "previous": lag(point).over(block_window),
            "following": lead(point).over(block_window),
        }
    )
    is_boundary = expr("previous IS NULL OR following IS NULL")
    boundary_df = neighbours_df.filter(is_boundary).withColumns(
        {
            "previous": coalesce("previous", lag(point).over(key_window)),
            "following": coalesce("following", lead(point).over(key_window)),
        }
    )
    return (
        neighbours_df.filter(~is_boundary).unionByName(boundary_df).drop(BLOCK_COLUMN)
    )


def at_start(name: str) -> Column:
    """Aggregate a measure by taking its value from the run's earliest row."""
    return min_by(name, "start_ts")


def at_end(name: str) -> Column:
    """Aggregate a measure by taking its value from the run's latest row."""
    return max_by(name, "end_ts")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap_s: int,
    merge_funcs: Mapping[str, MergeFunction],
    can_merge: Callable[[WindowSpec], Column] = lambda window: lit(True),
) -> DataFrame:
    """Merge each key's intervals (``start_ts``, ``end_ts``) that overlap or are at most ``max_gap_s`` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (
        expr(f"start_ts - INTERVAL {max_gap_s} SECONDS") <= prev_max_end
    ) & can_merge(window)
    return (
        spans.withColumn("_opens", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(merge_func(name).alias(name) for name, merge_func in merge_funcs.items()),
        )
        .drop("_run")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_s: int,
    measures: Mapping[str, tuple[Column, MergeFunction]],
    state_col: str | None = None,
    min_duration_s: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows that are at most ``max_gap_s`` apart and share the same ``state_col``.

    Returns one row per run with the keys, ``start_ts``, ``end_ts``, the state and the measures. Each measure
    pairs a row-level expression with an associative merge function, such as ``F.sum`` or :func:`at_start`.
    Runs shorter than ``min_duration_s`` are dropped.

    Runs are first detected within each block. Only a block's first and last runs can cross a block boundary,
    so only those are merged with the key's other blocks.
    """
    merge_funcs = {name: merge_func for name, (_, merge_func) in measures.items()} | (
        {state_col: at_start} if state_col else {}
    )

    def has_same_state(window: WindowSpec) -> Column:
        return col(state_col) == lag(state_col).over(window) if state_col else lit(True)

    block_window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy("start_ts")
    points = (
        _with_block(df)
        .withColumns({"start_ts": col("ts"), "end_ts": col("ts")})
        .withColumns({name: value for name, (value, _) in measures.items()})
        .withColumn(
            "_edge",
            lag("ts").over(block_window).isNull()
            | lead("ts").over(block_window).isNull(),
        )
    )
    block_runs = merge_spans(
        points,
        [BLOCK_COLUMN, *keys],
        max_gap_s,
        merge_funcs | {"_edge": F.max},
        has_same_state,
    )
    meets_min_duration = expr(f"end_ts >= start_ts + INTERVAL {min_duration_s} SECONDS")
    runs = merge_spans(
        block_runs.filter(col("_edge") | meets_min_duration).withColumn(
            "_inner_block", when(~col("_edge"), col(BLOCK_COLUMN))
        ),
        [*keys, "_inner_block"],
        max_gap_s,
        merge_funcs,
        lambda window: has_same_state(window)
        & (col(BLOCK_COLUMN) != lag(BLOCK_COLUMN).over(window)),
    )
    return runs.filter(meets_min_duration).drop("_inner_block")
