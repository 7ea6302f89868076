"""Heuristic quality filtering with limits learned per language and source.

A fixed cutoff tuned for English prose would reject German compounds or code-heavy sources. Instead, each
metric gets a quantile sketch per language and source, and a document fails if it lies far outside its group's
outer deciles. The margin also comes from the sketches, so sources with longer tails get wider limits.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    least,
    lit,
    struct,
    to_json,
    when,
)

from drivelake.llm import quantiles
from drivelake.llm.buffers import (
    NON_WHITESPACE_TABLE,
    TextBuffer,
    to_struct_array,
    make_byte_class_table,
    make_sliced_udf,
    count_hashes_per_owner,
    hash_ngrams,
)
from drivelake.llm.documents import document_key, text_or_empty, left_join_fields
from drivelake.operators.lookup import Lookup
from drivelake.session import as_scratch_table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
REPEAT_WINDOW_WORDS = 3

# If over 10% of a group is junk, its outer decile is unreliable, so cap the tail at this multiple of the quartile distance.
MAX_TAIL_RATIO = 4

_SYMBOLS = make_byte_class_table(b"#*$%&|<>")
_CAPITALS = make_byte_class_table(string.ascii_uppercase.encode())
_STARTS_WORD_CHARACTER = bytes(
    NON_WHITESPACE_TABLE[value] and not 0x80 <= value < 0xC0 for value in range(256)
)


@dataclass(frozen=True)
class QualityRule:
    """A ratio metric, ``count / per``, that must not be unusually high (or low, if ``two_sided``).

    Both terms are SQL expressions over ``COUNT_COLUMNS``. Each occurrence adds ``step`` to ``count``, so the
    metric's resolution for a document, its ``grain``, is ``step / per``.
    """

    name: str
    count: str
    per: str
    step: int = 1
    two_sided: bool = False

    @property
    def measure(self) -> str:
        return f"try_divide({self.count}, {self.per})"

    @property
    def grain(self) -> str:
        return f"try_divide({self.step}, {self.per})"

    def is_broken(self) -> Column:
        """Return the violation predicate for rows with count and limit columns. A null limit means unbounded."""
        return expr(f"{self.measure} NOT BETWEEN {self.name}_low AND {self.name}_high")


RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_words"),
    QualityRule(
        "repetition", "n_repeat_words", "n_words", step=2 * REPEAT_WINDOW_WORDS
    ),
)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    buffer = TextBuffer(texts)
    starts, stops, text_indices = buffer.words()
    ngram_hashes, ngram_starts = hash_ngrams(
        buffer.hashes(starts, stops), text_indices, REPEAT_WINDOW_WORDS
    )
    _, occurrences = count_hashes_per_owner(ngram_hashes, text_indices[ngram_starts])
    is_repeated = np.zeros(len(text_indices), np.bool_)
    is_repeated[
        ngram_starts[occurrences > 1, None] + np.arange(REPEAT_WINDOW_WORDS)
    ] = True
    return to_struct_array(
        n_words=buffer.count(text_indices),
        word_chars=buffer.count_bytes(_STARTS_WORD_CHARACTER),
        n_symbols=buffer.count_bytes(_SYMBOLS),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in buffer.parts], np.int64
        ),
        n_repeat_words=buffer.count(text_indices[is_repeated]),
        n_capitals=buffer.count_bytes(_CAPITALS),
    )


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS``. Words are split on ASCII whitespace and lines on ``\\n``.

    The fields count, in order: words, code points in words, characters in ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, words covered by a repeated trigram, and uppercase letters A to Z.
    """
    return make_sliced_udf(
        _compute_batch_counts, ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    )(text)


def _group_key(by: Sequence[str]) -> Column:
    """Combine the given columns into a single null-safe join key."""
    return to_json(array(lit(""), *[col(name).cast("string") for name in by]))


def build_metric_sketches(
    counts: DataFrame, by: Sequence[str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Sketch each rule's metric and grain per group. Union the sketches of several corpora to evaluate them as one."""
    stack_args = (
        f"'{rule.name}', false, {rule.measure}, '{rule.name}', true, {rule.grain}"
        for rule in rules
    )
    unpivoted = counts.select(
        *by,
        expr(
            f"stack({2 * len(rules)}, {', '.join(stack_args)}) AS (rule, is_grain, value)"
        ),
    )
    return quantiles.sketch(unpivoted, [*by, "rule", "is_grain"], col("value"))


def _max_deviation(
    median: Column, quartile: Column, decile: Column, grain: Column, spreads: float
) -> Column:
    """Return the maximum allowed deviation of a metric on one side of the median."""
    tail = least(
        F.abs(decile - median), MAX_TAIL_RATIO * (F.abs(quartile - median) + grain)
    )
    return tail + spreads * (tail + grain)


def compute_adaptive_limits(
    sketches: DataFrame,
    by: Sequence[str],
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
) -> DataFrame:
    """Compute each group's ``documents`` count and each rule's ``_low`` and ``_high`` limits.

    The limits lie ``spreads`` spreads beyond the outer deciles. One spread is the distance from the median to
    that decile plus the 90th percentile of the grain. Including the grain allows a short document a few
    occurrences even when the metric is usually zero.
    """
    probabilities = {f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90)}
    aggregations = [F.max("count").alias("documents")]
    for rule in rules:
        is_metric_row, is_grain_row = (
            expr(f"rule = '{rule.name}' AND is_grain = {is_grain}")
            for is_grain in (False, True)
        )
        p10, p25, median, p75, p90 = (
            F.max(when(is_metric_row, col(name))) for name in probabilities
        )
        grain = F.max(when(is_grain_row, col("p90")))
        low = when(
            lit(rule.two_sided),
            median - _max_deviation(median, p25, p10, grain, spreads),
        )
        high = median + _max_deviation(median, p75, p90, grain, spreads)
        aggregations += [low.alias(f"{rule.name}_low"), high.alias(f"{rule.name}_high")]
    return (
        quantiles.estimate_quantiles(
            sketches, [*by, "rule", "is_grain"], **probabilities
        )
        .groupBy(*by)
        .agg(*aggregations)
    )


def _compute_effective_limits(
    sketches: DataFrame,
    by: Sequence[str],
    rules: Sequence[QualityRule],
    spreads: float,
    full_weight_docs: int,
) -> DataFrame:
    """Compute each ``group``'s limits, shrunk toward its parent group's if it has under ``full_weight_docs`` documents."""
    limit_cols = [f"{rule.name}_{side}" for rule in rules for side in ("low", "high")]
    groups = (
        sketches.select(*by)
        .distinct()
        .withColumns(dict.fromkeys(limit_cols, lit(None).cast("double")))
    )
    parent_weight = f"greatest(1 - documents / {full_weight_docs}, 0)"
    for depth in range(len(by) + 1):
        limits = compute_adaptive_limits(
            sketches, by[:depth], rules, spreads
        ).withColumn("group", _group_key(by[:depth]))
        level_limits = limits.selectExpr(
            "group", "documents", *(f"{name} AS _{name}" for name in limit_cols)
        )
        groups = Lookup(level_limits, ["group"]).join(
            groups.withColumn("group", _group_key(by[:depth]))
        )
        blended_exprs = (
            f"_{name} + coalesce({parent_weight} * ({name} - _{name}), 0) AS {name}"
            for name in limit_cols
        )
        groups = groups.select(*by, *map(expr, blended_exprs))
    return groups.select(_group_key(by).alias("group"), *limit_cols)


def apply_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    spreads: float = 3.0,
    full_weight_docs: int = 30,
    min_words: int = 50,
    max_repeated_percent: int = 50,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and ``kept`` to every document.

    A document fails the base check if it is too short or too repetitive. It is then rejected without evaluating
    the rules and is excluded from limit estimation. All other documents are checked against their group's limits.
    These are interpolated linearly from the parent group's limits (``by`` without its last column) to the
    group's own as its size approaches ``full_weight_docs``. Limits are inclusive.

    Null and empty texts have all-zero counts. A null language or source forms its own group.
    Duplicate rows are counted once and get the same result; ids do not affect it. Empty input returns no rows.
    """
    level_names = [f"level_{depth}" for depth in range(len(by))]
    key = struct(document_key().alias("doc"), _group_key(by).alias("group"))
    level_cols = [col(name).alias(level) for name, level in zip(by, level_names)]
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_percent} * n_words"
    counts = as_scratch_table(
        docs.select(
            key.alias("key"), *level_cols, text_counts(text_or_empty()).alias("counts")
        )
        .select("key", *level_names, "counts.*")
        .distinct()
        .withColumn("base_failed", expr(base_failed))
    )
    sketches = as_scratch_table(
        build_metric_sketches(counts.filter("NOT base_failed"), level_names, rules)
    )
    limits = Lookup(
        _compute_effective_limits(
            sketches, level_names, rules, spreads, full_weight_docs
        ),
        ["group"],
    )
    violations = [
        when(~col("base_failed") & rule.is_broken(), rule.name) for rule in rules
    ]
    results = (
        limits.join(counts.withColumn("group", col("key.group")), "left")
        .select(
            "key",
            *COUNT_COLUMNS,
            "base_failed",
            array_compact(array(*violations)).alias("failed_rules"),
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )
    return left_join_fields(docs, key, results, lambda result: result.dropFields("key"))
