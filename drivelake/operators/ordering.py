"""Row numbers, running aggregates, top-N rows and exact percentiles for groups too large for one task.

A window partitioned by group sorts the whole group in a single task. These operators split each group into
blocks (ranges of the sort order), sort only within each block, and combine blocks using one summary row each.
Group keys must be non-null, except in :func:`top_n_per_group`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    spark_partition_id,
)

from drivelake.operators.lookup import Lookup

# A group of this size sorts in about a second, so splitting it into blocks would cost more than it saves.
MAX_ROWS_SORTED_WHOLE = 500_000

# Up to this rank, Spark's window group limit optimisation prunes each group before the shuffle.
_BUILT_IN_GROUP_LIMIT = 1000


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_key(key: Column) -> Column:
    """Make a join key non-nullable. Otherwise Spark adds a null filter to one side only, preventing scan reuse."""
    return coalesce(key, lit(0))


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    value: Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add ``_block`` and ``_carry``, the aggregate of ``value`` over all preceding blocks in the group."""
    blocked_df = df.withColumn("_block", _null_safe_key(block))
    carry_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_carry"))
        .withColumn(
            "_carry", agg_func("_carry").over(_preceding_rows_window(keys, "_block"))
        )
    )
    return blocked_df.join(carry_df, [*keys, "_block"])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    output_col: str,
    start: int = 0,
    largest_group: int | None = None,
) -> DataFrame:
    """Number the rows of each group by ``order_by``. ``block`` must be an integer, non-decreasing in that order.

    Splitting into blocks needs a second pass over ``df``. This is skipped when ``largest_group``, a measured
    upper bound on the group size, is small enough.
    """
    if keys and largest_group is not None and largest_group <= MAX_ROWS_SORTED_WHOLE:
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
            + (start - 1),
        )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order_by)
    )
    row_number = expr(f"coalesce(_carry, 0) + {start - 1}") + block_row_number
    numbered_df = _with_carry(df, keys, block, lit(1), F.sum).withColumn(
        output_col, row_number.cast("int")
    )
    return numbered_df.drop("_block", "_carry")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows. ``order_by`` must be unique per group."""
    max_in_block = F.max(value_col).over(
        _preceding_rows_window([*keys, "_block"], order_by)
    )
    with_carry_df = _with_carry(df, keys, block, col(value_col), F.max)
    return with_carry_df.withColumn(output_col, greatest("_carry", max_in_block)).drop(
        "_block", "_carry"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Groups are pruned per input partition before the final ranking in one task. For limits up to 1,000, Spark
    does this before any shuffle. Larger limits need an extra shuffle, which is not affected by group skew.
    """

    def take_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > _BUILT_IN_GROUP_LIMIT:
        df = take_top_n(
            df.withColumn("_part", spark_partition_id()), [*keys, "_part"]
        ).drop("_part", rank_col)
    return take_top_n(df, keys)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per group, interpolated at position ``p * (n - 1)``.

    Spark's ``percentile`` buffers a group's values in one task. Instead, a histogram locates the few bins
    containing the target positions, and only their distinct values are shuffled and sorted.
    Values must be finite. ``df`` is scanned twice, so it must be deterministic.
    """
    binned_df = df.select(*keys, col(value_col).alias("_value"))
    binned_df = binned_df.withColumn(
        "_bin", _null_safe_key(floor(col("_value") / bin_width))
    )
    positions = {
        name: f"({fraction}D * (_total - 1))" for name, fraction in fractions.items()
    }
    is_target_bin = " OR ".join(
        f"ceil({p}) >= _below AND floor({p}) < _below + size"
        for p in positions.values()
    )
    target_bins = (
        binned_df.groupBy(*keys, "_bin")
        .agg(count("*").alias("size"))
        .withColumn(
            "_below",
            coalesce(F.sum("size").over(_preceding_rows_window(keys, "_bin")), lit(0)),
        )
        .withColumn("_total", F.sum("size").over(Window.partitionBy(*keys)))
        .filter(is_target_bin)
    )
    offset_in_bin = coalesce(
        F.sum("count").over(_preceding_rows_window([*keys, "_bin"], "_value")), lit(0)
    )
    values_df = Lookup(target_bins.drop("size"), [*keys, "_bin"]).join(binned_df)
    ranked_df = (
        values_df.groupBy(values_df.columns)
        .count()
        .withColumn("_below", col("_below") + offset_in_bin)
    )

    def interpolate(position: str) -> Column:
        lower, upper = (
            f"max(IF(_below <= {round_func}({position}), _value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")

    percentiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked_df.groupBy(*keys, "_total").agg(*percentiles).drop("_total")
