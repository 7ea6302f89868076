"""Physical table layout: partitioning, bucketing and sort order."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from drivelake.session import is_local, with_small_splits

BUCKETS_SETTING = "spark.drivelake.vehicleBuckets"
MAX_BUCKETS = 256
# Tasks sort rows before writing, and a log row takes over 100 bytes in the sort, however small it is on disk.
ROWS_PER_TASK = 2_000_000

ROWS_PER_BUCKET = 8_000_000

_MAX_RANGES = 200_000

# (epoch day, vehicle bucket out of ``MAX_BUCKETS``). A None day means null timestamps; a None bucket means all buckets.
type Shard = tuple[int | None, int | None]


def vehicle_bucket(count: int | str = MAX_BUCKETS, vehicle: str = "vehicle_id") -> str:
    """Return a SQL expression that hashes a row's vehicle into one of ``count`` buckets."""
    return f"int(pmod(xxhash64({vehicle}), {count}))"


def rebalanced(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows by ``keys``. Spark coalesces small partitions and splits large ones based on size in bytes."""
    return (
        rows.withColumn("_file", xxhash64(*map(F.expr, keys)))
        .hint("rebalance", "_file")
        .drop("_file")
    )


def ranged(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``keys`` into roughly equal row counts, regardless of skew or compression ratio.

    Ties are broken by input partition ID, which is deterministic across retries. A range boundary can therefore
    fall between duplicates, so no task has to write more copies of a row than a single task read.
    """
    row_count = rows.count()
    num_partitions = max(
        min(row_count // ROWS_PER_TASK + 1, _MAX_RANGES), min(row_count // 1000 + 1, 8)
    )
    return rows.repartitionByRange(
        num_partitions, *map(F.expr, keys), spark_partition_id()
    )


def read_with_sized_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with input splits sized to about ``ROWS_PER_TASK`` rows, regardless of compression ratio.

    Use this to read a large log before calling :func:`ranged`. A task that shuffles to hundreds of partitions
    sorts all of its input first, and a default-sized split holds tens of millions of rows.
    """
    df = read(spark)
    num_tasks = df.count() // ROWS_PER_TASK + 1
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df
    read_session = with_small_splits(spark)
    read_session.conf.set("spark.sql.files.minPartitionNum", num_tasks)
    return read(read_session)


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, distribution and sort order, defined as SQL expressions.

    ``partitions`` maps each partition column's DDL (name and type) to its expression. ``spread`` repartitions rows by
    the partition columns and the ``together`` keys, and files are sorted by ``order``.

    A partition expression may use the ``{buckets}`` placeholder. Its value comes from ``buckets_setting``, falling
    back to ``buckets``, a pair of (local, cluster) defaults. If the first partition column is a date, ``period``
    is the template that maps any date ``{}`` to its partition value.
    """

    partitions: Mapping[str, str] = field(default_factory=dict)
    together: Sequence[str] = ()
    order: Sequence[str] = ()
    spread: Callable[[DataFrame, Sequence[str]], DataFrame] | None = rebalanced
    buckets: tuple[int, int] = (1, 64)
    buckets_setting: str = BUCKETS_SETTING
    period: str = "{}"

    @property
    def columns(self) -> list[str]:
        """The names of the partition columns."""
        return [column_ddl.split()[0] for column_ddl in self.partitions]

    @property
    def derived(self) -> list[str]:
        """The partition columns that are computed rather than part of the table's own schema."""
        return [
            name
            for name, expr in zip(self.columns, self.partitions.values())
            if name != expr
        ]

    def bucket_count(self, spark: SparkSession) -> int:
        """Return the number of buckets for a new table."""
        count = int(
            spark.conf.get(self.buckets_setting, str(self.buckets[not is_local(spark)]))
        )
        if count < 1 or self.buckets_setting == BUCKETS_SETTING and MAX_BUCKETS % count:
            raise ValueError(f"{self.buckets_setting} cannot be {count}")
        return count

    def buckets_for(self, rows: DataFrame) -> int:
        """Return :meth:`bucket_count`, scaled up to at most the cluster default for a large table in local mode.

        An explicitly configured bucket count is never scaled.
        """
        count = self.bucket_count(rows.sparkSession)
        if (
            count < self.buckets[1]
            and rows.sparkSession.conf.get(self.buckets_setting, None) is None
        ):
            target_count = min(rows.count() // ROWS_PER_BUCKET, self.buckets[1])
            while 2 * count <= target_count:
                count *= 2
        return count

    def place(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Add any missing partition columns."""
        partition_exprs = zip(
            self.columns,
            (expr.format(buckets=buckets) for expr in self.partitions.values()),
        )
        return rows.withColumns(
            {
                name: F.expr(expr)
                for name, expr in partition_exprs
                if name not in rows.columns
            }
        )

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition so that each output file's rows are in one task. ``df`` must have the partition columns."""
        keys = [*self.columns, *self.together]
        return self.spread(df, keys) if keys and self.spread else df

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort distributed rows within partitions, so that Parquet statistics let readers skip most of a file."""
        return (
            rows.sortWithinPartitions(*self.columns, *self.order)
            if self.order
            else rows
        )

    def holding(self, shards: Collection[Shard], buckets: int) -> Column:
        """Return a partition filter that selects the given shards in a :func:`by_date` layout."""
        date_col = self.columns[0]
        days_by_bucket = defaultdict(set)
        for day, bucket in shards:
            days_by_bucket[
                "true" if bucket is None else f"bucket = {bucket % buckets}"
            ].add(day)

        def date_filter(days: set[int | None]) -> str:
            dates = ", ".join(
                self.period.format(f"date_from_unix_date({day})")
                for day in sorted(days - {None})
            )
            return " OR ".join(
                filter(
                    None,
                    [
                        dates and f"{date_col} IN ({dates})",
                        None in days and f"{date_col} IS NULL",
                    ],
                )
            )

        return F.expr(
            " OR ".join(
                f"{bucket} AND ({date_filter(days)})"
                for bucket, days in days_by_bucket.items()
            )
            or "false"
        )


def by_date(
    time: str, *order: str, column: str = "log_date", period: str = "{}", **more
) -> Layout:
    """Return a layout partitioned by the date of the ``time`` expression and by vehicle bucket.

    Each partition can be read and overwritten independently.
    """
    partitions = {
        f"{column} DATE": period.format(f"CAST({time} AS DATE)"),
        "bucket INT": vehicle_bucket("{buckets}"),
    }
    return Layout(partitions, order=order, period=period, **more)
