"""Helpers for selective, skewed joins between tables that both grow with the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from drivelake.session import as_scratch_table, run_with_metrics

# Maximum number of 64-bit words in the bitmap filter, regardless of corpus size.
BITMAP_WORDS = 1 << 19

# A key is hot if its row count exceeds both MIN_ROWS_PER_SALT and total rows / MAX_HOT_KEYS,
# so there are always fewer than MAX_HOT_KEYS hot keys.
MIN_ROWS_PER_SALT = 256
MAX_HOT_KEYS = 100_000


def prefilter_by_bitmap(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to those whose key may be in the single-column ``keys_df``, without shuffling them.

    The keys are hashed into a fixed-size bitmap, like a Bloom filter with one hash function. There are no false
    negatives, but false positives increase as the bitmap fills, so an exact join must follow.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(BITMAP_WORDS))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), xxhash64(value).bitwiseAND(63).cast("int")
        )

    filter_key = col(keys_df.columns[0])
    bitmap = keys_df.groupBy(word_index(filter_key).alias("_word")).agg(
        bit_or(bit_mask(filter_key)).alias("_bits")
    )
    is_set = (word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask(key)) != 0
    )
    return rows.join(broadcast(bitmap), is_set, "semi")


class KeySummary:
    """A materialized per-key aggregate that can be joined back to its source rows with skew handling.

    ``count`` names the column holding each key's row count, so hot keys are known exactly and each is salted
    across as many tasks as it needs. Extra ``metrics`` are computed during materialization and exposed in
    ``measured``.
    """

    def __init__(self, table: DataFrame, key: str, count: str, **metrics: Column):
        metrics |= {"rows": F.sum(count), "largest": F.max(count)}
        self.table, self.measured = run_with_metrics(as_scratch_table, table, **metrics)
        self.key, self.largest = key, self.measured["largest"] or 0
        self._per_salt = max(
            MIN_ROWS_PER_SALT, -(-(self.measured["rows"] or 0) // MAX_HOT_KEYS)
        )
        self._salts = greatest(ceil(col(count) / self._per_salt), lit(1))

    def join(self, rows: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` (left side) to the summary, salting hot keys by ``spread_by``, which must vary within a key."""
        if self.largest <= self._per_salt:
            return rows.join(self.table, self.key, how)
        hot_keys = self.table.select(self.key, self._salts.alias("_salts")).filter(
            "_salts > 1"
        )
        salt = pmod(xxhash64(spread_by, lit("salt")), coalesce("_salts", lit(1)))
        salted_df = (
            rows.join(broadcast(hot_keys), self.key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0).cast("long"), self._salts - 1))
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")

    def pick(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Inner join mostly unmatched ``rows``, using a bitmap prefilter to drop non-matches before the shuffle."""
        return self.join(
            prefilter_by_bitmap(rows, col(self.key), self.table.select(self.key)),
            spread_by,
        )
