"""Multiset operations, which take duplicate rows into account."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

_REDUCE_BATCH_ROWS = 1 << 20


def reduce_within_partitions(
    df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``reduce_fn`` to each partition in chunks of bounded size. A group's rows may span several chunks."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _REDUCE_BATCH_ROWS:
                yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from reduce_fn(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(reduce_partition, schema)


def collapse_repeats(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows within each chunk of a partition into one row with a ``copies`` count.

    This is a map-side partial aggregation. It needs no shuffle or state, so it also works on streaming DataFrames.
    """
    columns = df.columns

    def count_duplicates(chunk: pa.Table) -> pa.Table:
        counts = chunk.group_by(columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "copies"]
        )

    return reduce_within_partitions(
        df,
        count_duplicates,
        StructType(list(df.schema.toNullable())).add("copies", "long"),
    )


def expand_repeats(
    df: DataFrame, count_col: str = "copies", copies_at_once: int = 4096
) -> DataFrame:
    """Repeat each row ``count_col`` times, first distributing the copies across tasks in chunks."""
    chunks = df.withColumn(
        "_first", expr(f"explode(sequence(1, {count_col}, {copies_at_once}))")
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {copies_at_once - 1}, {count_col})))"
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        "_first", "_copy", count_col
    )


def except_rows(
    df: DataFrame, other: DataFrame, copies_at_once: int = 4096
) -> DataFrame:
    """Return the multiset difference: ``df`` with one copy removed for each equal row in ``other``.

    ``exceptAll`` materializes all remaining copies of a row as a single list in one task's memory. This
    function distributes them across tasks in chunks first.
    """
    remaining_counts = (
        df.withColumn("_copies", lit(1))
        .unionByName(other.withColumn("_copies", lit(-1)))
        .groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    return expand_repeats(remaining_counts, "_copies", copies_at_once)
