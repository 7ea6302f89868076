"""CAN signal analytics: pivoting, summary statistics and pairwise correlations."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    last,
    lit,
    when,
)

from drivelake.analytics.seconds import SECOND_KEY, filter_signals
from drivelake.chunks.grid import with_epoch_second
from drivelake.functions.numeric import is_finite, pearson
from drivelake.functions.telemetry import is_valid_reading
from drivelake.functions.time import calendar_date
from drivelake.operators.timeline import with_bounded_window
from drivelake.schemas import CORE_SIGNALS

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error of about 0.1%.
_SKETCH_SIZE = 2000


def pivot_and_forward_fill(
    can: DataFrame, signals: Sequence[str] = CORE_SIGNALS, max_age_s: int = 2
) -> DataFrame:
    """Pivot to one row per vehicle and timestamp with a column per signal, forward-filling up to ``max_age_s``.

    ``filled`` is the number of forward-filled columns in the row.
    """
    slots = [f"slot{index}" for index in range(len(signals))]
    values = [when(col("signal") == signal, col("value")) for signal in signals]
    # Deduplicate by latest loaded_at, then by greatest value. Two hash aggregates are faster than one sort aggregate.
    pivoted = (
        filter_signals(can, *signals)
        .filter(is_valid_reading())
        .groupBy("vehicle_id", "ts", "loaded_at")
        .agg(*(F.max(value).alias(slot) for value, slot in zip(values, slots)))
        .groupBy("vehicle_id", "ts")
        .agg(
            *(
                expr(f"max_by({slot}, IF({slot} IS NULL, NULL, loaded_at)) AS {slot}")
                for slot in slots
            )
        )
    )

    def build_last_non_null_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            f"{slot}_ts": expr(f"IF({slot} IS NULL, NULL, ts)") for slot in slots
        }
        columns |= {f"{slot}_value": col(slot) for slot in slots}
        return {
            name: last(value, ignorenulls=True).over(running_window)
            for name, value in columns.items()
        }

    with_last_values = with_bounded_window(
        pivoted, ["vehicle_id"], build_last_non_null_columns, max_age_s
    )
    fill_flags = (
        expr(f"IF({slot} IS NULL AND {slot}_ts >= oldest, 1, 0)") for slot in slots
    )
    return with_last_values.withColumn(
        "oldest", expr(f"ts - INTERVAL {max_age_s} SECONDS")
    ).select(
        "vehicle_id",
        "ts",
        *(
            expr(f"IF({slot}_ts >= oldest, {slot}_value, NULL)").alias(signal)
            for signal, slot in zip(signals, slots)
        ),
        reduce(add, fill_flags).alias("filled"),
    )


def _merge_moments(partial_stats: DataFrame, *keys: str) -> DataFrame:
    """Merge partial statistics by key.

    The sum of squares is centred on the merged mean, so a constant signal keeps a standard deviation of 0.
    """
    window = Window.partitionBy(*keys)
    mean = F.sum(col("readings") * col("value_mean")).over(window) / F.sum(
        "readings"
    ).over(window)
    return (
        partial_stats.withColumn("mean", mean)
        .groupBy(*keys)
        .agg(
            expr("sum(readings) AS readings"),
            expr("max(mean) AS value_mean"),
            expr("sum(squares + readings * pow(value_mean - mean, 2)) AS squares"),
            expr("min(value_min) AS value_min"),
            expr("max(value_max) AS value_max"),
        )
    )


def compute_signal_rollup(can: DataFrame) -> DataFrame:
    """Compute statistics for each signal at three values of ``level``: per vehicle and day, per vehicle, and fleet.

    The log is aggregated once, by day. The coarser levels are rolled up from the daily aggregates.
    """
    readings = can.filter(col("signal").isNotNull() & is_finite("value"))
    daily_stats = readings.groupBy(
        "signal", "vehicle_id", calendar_date().alias("log_date")
    ).agg(
        expr("count(*) AS readings"),
        expr("avg(value) AS value_mean"),
        expr("var_pop(value) * count(*) AS squares"),
        expr("min(value) AS value_min"),
        expr("max(value) AS value_max"),
    )
    vehicle_stats = _merge_moments(daily_stats, "signal", "vehicle_id")
    rollup = daily_stats.withColumn("level", lit("day"))
    for level, level_stats in (
        ("vehicle", vehicle_stats),
        ("fleet", _merge_moments(vehicle_stats, "signal")),
    ):
        rollup = rollup.unionByName(
            level_stats.withColumn("level", lit(level)), allowMissingColumns=True
        )
    with_stddev = rollup.withColumn(
        "squares", expr("sqrt(try_divide(squares, readings - 1))")
    )
    return with_stddev.select("level", *daily_stats.columns).withColumnRenamed(
        "squares", "value_std"
    )


def estimate_signal_quantiles(can: DataFrame) -> DataFrame:
    """Estimate each signal's 1st, 50th and 99th percentiles, per vehicle and fleet-wide (null ``vehicle_id``)."""
    readings = can.filter(
        expr("vehicle_id IS NOT NULL AND signal IS NOT NULL") & is_finite("value")
    )
    sketch = kll_sketch_agg_double("value", _SKETCH_SIZE)
    vehicle_sketches = readings.groupBy("signal", "vehicle_id").agg(
        sketch.alias("sketch")
    )
    fleet_sketches = vehicle_sketches.groupBy("signal").agg(
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")
    )
    return (
        vehicle_sketches.unionByName(fleet_sketches, allowMissingColumns=True)
        .withColumn("readings", kll_sketch_get_n_double("sketch"))
        .withColumn(
            "q", kll_sketch_get_quantile_double("sketch", lit([0.01, 0.5, 0.99]))
        )
        .selectExpr(
            "signal",
            "vehicle_id",
            "readings",
            "q[0] AS p01",
            "q[1] AS p50",
            "q[2] AS p99",
        )
    )


def compute_signal_correlations(can: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of one-second means for each vehicle and pair of signals.

    Each second has one mean per signal, so the self-join's fan-out depends on the number of signals, not the row
    count. The pairs are partially aggregated in the same task as the join.
    """
    means = (
        with_epoch_second(can.filter(is_valid_reading()))
        .groupBy(*SECOND_KEY, "signal")
        .agg(avg("value").alias("level"))
    )
    left, right = (
        means.selectExpr(*SECOND_KEY, f"signal AS signal_{side}", f"level AS {side}")
        for side in "ab"
    )
    return (
        left.join(right, SECOND_KEY)
        .filter("signal_a < signal_b")
        .groupBy("vehicle_id", "signal_a", "signal_b")
        .agg(
            count("*").alias("seconds"),
            when(count("*") >= 3, pearson("a", "b", 1e-9)).alias("correlation"),
        )
    )
