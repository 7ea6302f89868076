"""Join a log to a much smaller lookup table, using broadcast or salting to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from drivelake.session import checkpointed, run_with_metrics

BROADCAST_SETTING = "spark.drivelake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot above this fraction of the rows. There are at most 1,000 hot keys, each with NUM_SALTS salt values.
HOT_KEY_FRACTION = 0.001
NUM_SALTS = 1024

_SAMPLE_FRACTION = 0.02


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's in-memory size in bytes."""
    size_exprs = [str(8 * (len(table.columns) + 1))]
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


class Lookup:
    """A lookup table that is materialized and measured once, for joining to much larger tables.

    Catalyst estimates an aggregate's size from its input, so it would shuffle a whole log just to join
    one row per vehicle. This class picks the join strategy from the measured size instead: a small table is
    broadcast. For a larger one, an extra pass detects hot keys, which are then salted across many tasks.

    Pass ``size_bytes`` if the table has already been materialized and measured.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], size_bytes: int | None = None
    ):
        if size_bytes is None:
            table, metrics = run_with_metrics(
                checkpointed, table, size=total_bytes(table)
            )
            size_bytes = metrics["size"]
        self.table = table
        self.keys = list(keys)
        self.size_bytes = size_bytes

    def join(
        self, df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        Rows match if their join keys are equal and the optional ``condition`` holds.
        """
        if self.leaves_in_place(df):
            return _join(df, broadcast(self.table), self.keys, how, condition)
        num_salts = self._salts_for(df)
        salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated_table = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return _join(
            salted_df,
            replicated_table.hint("merge"),
            [*self.keys, "_salt"],
            how,
            condition,
        ).drop("_salt")

    def leaves_in_place(self, df: DataFrame) -> bool:
        """Return True if the table is small enough to broadcast, so that ``df`` is not shuffled."""
        return self.size_bytes <= int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    def _salts_for(self, df: DataFrame) -> Column:
        """Return the number of salt values per key: ``NUM_SALTS`` for hot keys, otherwise 1."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        hot_keys = _find_hot_keys(df.selectExpr(f"{key_hash} AS key"))
        return (
            expr(f"IF({key_hash} IN ({', '.join(map(str, hot_keys))}), {NUM_SALTS}, 1)")
            if hot_keys
            else lit(1)
        )


def _find_hot_keys(keys_df: DataFrame) -> list[int]:
    """Return the ``key`` values above ``HOT_KEY_FRACTION`` of a sample. Sampling affects only salting, not results."""

    def collect_top_keys(counts: DataFrame) -> list[Row]:
        return (
            counts.orderBy(desc("count")).limit(round(1 / HOT_KEY_FRACTION)).collect()
        )

    counts = keys_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    candidates, metrics = run_with_metrics(
        collect_top_keys, counts, sampled=F.sum("count")
    )
    return [
        key
        for key, count in candidates
        if count > max(1, HOT_KEY_FRACTION * metrics["sampled"])
    ]


def _join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, condition: Column | None
) -> DataFrame:
    if condition is None:
        return df.join(table, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        table.withColumnsRenamed(key_aliases), keys_match & condition, how
    ).drop(*key_aliases.values())
