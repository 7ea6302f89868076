"""Rare-shingle blocking for large groups of similar texts that mostly fall below the similarity threshold.

If the shingles two texts share account for fractions a and b of their weights, their probability Jaccard index
is at most 1 / (1 / a + 1 / b - 1). With shingles ordered from rare to common, neither fraction exceeds its text's
remaining weight from the first shared shingle onward. Two texts therefore only need comparing under a shingle
where both have enough weight remaining, as in prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008). Pages that
share only a template have too little weight remaining at the template's shingles, so they are never compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, xxhash64

from drivelake.llm.joins import KeySummary
from drivelake.session import as_scratch_table

_ROUNDING_TOLERANCE = 1e-6


def build_candidate_blocks(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return rows of ``group``, ``circle`` (the blocking key), ``node`` and ``remaining``.

    Any two texts whose similarity reaches the threshold share a block. ``shingles`` is a materialized table with
    one row per ``group``, ``node`` and ``shingle``, where ``share`` is the shingle's fraction of the node's weight.
    Shingles that occur in exactly the same nodes are merged, so a template produces a single block.
    """
    keyed_shingles = shingles.withColumn("shingle", xxhash64("group", "shingle"))
    min_similarity = threshold * (1 - _ROUNDING_TOLERANCE)
    shingle_stats = keyed_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("circle")
    )
    frequency_window = Window.partitionBy("group", "node").orderBy(
        desc("holders"), "circle"
    )
    prefixes = as_scratch_table(
        KeySummary(shingle_stats.filter("holders > 1"), "shingle", "holders")
        .pick(keyed_shingles, spread_by="node")
        .groupBy("group", "node", "holders", "circle")
        .agg(F.sum("share").alias("share"))
        .select(
            "group",
            "circle",
            "node",
            F.sum("share").over(frequency_window).alias("remaining"),
        )
        .filter(col("remaining") >= min_similarity)
    )
    block_stats = prefixes.groupBy("circle").agg(
        count("*").alias("members"), F.max("remaining").alias("most")
    )
    return (
        KeySummary(block_stats.filter("members > 1"), "circle", "members")
        .join(prefixes, spread_by="node")
        .filter(expr("1 / (1 / remaining + 1 / most - 1)") >= min_similarity)
        .select(prefixes.columns)
    )
