"""Allow or block pages for the corpus based only on their URL. Uses built-in DataFrame functions, no UDFs.

Explicit rules take precedence. URLs that match no rule are classified by logistic regression on hashed character
n-grams of the host and path, which generalises from a few labels to similar-looking hosts.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from drivelake.llm.documents import (
    ascii_lower,
    let,
    unused_column_name,
    with_struct_fields,
)
from drivelake.llm.ordinal import SparseRows, fit_ordinal
from drivelake.operators.lookup import Lookup

NUM_FEATURES = 1 << 15
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (A-Z lowercased) and ``path``. Both are empty if it has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _hashed_ngrams(column_name: str) -> Column:
    """Hash the n-grams of ``host`` or ``path``. Boundary markers distinguish prefixes and suffixes from infixes."""

    def hash_ngrams_of_size(padded: Column, size: int) -> Column:
        # A lookahead extracts all overlapping n-grams in one pass; each substring call would rescan from the start.
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return transform(
            ngrams,
            lambda ngram: pmod(F.hash(lit(column_name), ngram), lit(NUM_FEATURES)),
        )

    padded = concat(lit("^"), col(column_name), lit("$"))
    return concat(*[hash_ngrams_of_size(padded, size) for size in NGRAM_SIZES])


def _url_features() -> Column:
    """Return the distinct host and path features as separate arrays, so a long path cannot outweigh the host."""
    return array(
        *[
            array_distinct(_hashed_ngrams(column_name))
            for column_name in ("host", "path")
        ]
    )


@dataclass(frozen=True, eq=False)
class UrlModel:
    """Logistic regression model with one weight per hashed n-gram and a bias (the baseline log-odds)."""

    weights: np.ndarray
    bias: float

    def block_probability(self) -> Column:
        """Score rows that have ``host`` and ``path``. The weights are embedded in the plan as a fixed-size literal."""
        weights = split(
            lit(",".join(f"{weight:.5g}" for weight in self.weights)), ","
        ).cast("ARRAY<FLOAT>")

        def add_part_score(log_odds: Column, features: Column) -> Column:
            total = aggregate(
                features, lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return log_odds + total / sqrt(greatest(F.size(features), lit(1)))

        return 1 / (
            1 + exp(-aggregate(_url_features(), lit(self.bias), add_part_score))
        )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, penalty: float = 0.01
) -> UrlModel:
    """Train the model on rows with a ``url`` and a boolean ``blocked`` label.

    At most ``max_examples`` distinct (host, path) pairs are sampled by hash; only their features and labels are
    collected to the driver. Rows with a null are ignored, and conflicting labels resolve to blocked. With only
    one class the model always predicts that class, and with no labels it blocks nothing.
    """
    examples = (
        labelled.filter("url IS NOT NULL AND blocked IS NOT NULL")
        .groupBy(parse_host_and_path(col("url")).alias("parts"))
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(xxhash64("parts"), "parts")
        .limit(max_examples)
        .select("blocked", "parts.*")
        .select("blocked", _url_features().alias("parts"))
        .collect()
    )
    labels = np.array([example.blocked for example in examples], np.int64)
    if len(set(labels)) < 2:
        return UrlModel(np.zeros(NUM_FEATURES), np.inf if labels.any() else -np.inf)
    parts = [part for example in examples for part in example.parts]
    sizes = np.array([len(part) for part in parts])
    values = np.repeat(np.maximum(sizes, 1) ** -0.5, sizes)
    features = SparseRows(
        sizes.reshape(-1, 2).sum(axis=1),
        np.fromiter(chain.from_iterable(parts), np.int64),
        values,
    )
    weights, (threshold,) = fit_ordinal([features], labels, NUM_FEATURES, penalty)
    return UrlModel(weights, -float(threshold))


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``address``, best ``rule`` and its ``action`` for each distinct (host, path) that matches a rule."""
    valid_rules = rules.filter(
        "host IS NOT NULL AND action IN ('allow', 'block')"
    ).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    max_labels = valid_rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1
    label_counts = sequence(
        lit(1), least(F.size(split("host", r"\.")), lit(max_labels))
    )
    domains = addresses.distinct().select(
        "host", "path", explode(label_counts).alias("labels")
    )
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -labels)"))
    rule = concat("domain", "prefix")
    return (
        Lookup(valid_rules.distinct(), ["domain"])
        .join(domains, condition=col("path").startswith(col("prefix")))
        .groupBy(concat("host", "path").alias("address"))
        .agg(F.max(struct(length(rule), "action", rule.alias("rule"))).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` to each row, based on its ``url``.

    A rule (``host``, ``path``, ``action``: ``allow`` or ``block``) matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest match wins, and ties resolve to block. If no rule matches,
    ``rule`` is null and the URL is blocked when the model's probability is at least ``threshold``.

    A null, empty or malformed URL has an empty host and path, and is classified by the model. Rules with a null
    host or an unknown action are ignored; a null path matches every path. Duplicate rows get the same verdict.
    Empty input returns no rows.
    """
    parsed = with_struct_fields(pages, parse_host_and_path(col("url")))
    address_col, rule_col, action_col = (
        f"{unused_column_name(parsed)}{name}" for name in ("address", "rule", "action")
    )
    rule_lookup = Lookup(
        _match_rules(parsed.select("host", "path"), rules).toDF(
            address_col, rule_col, action_col
        ),
        [address_col],
    )

    def build_verdict(probability: Column) -> Column:
        model_verdict = when(probability >= threshold, "block").otherwise("allow")
        return struct(
            probability.alias("block_probability"),
            col(rule_col).alias("rule"),
            coalesce(action_col, model_verdict).alias("verdict"),
        )

    joined = rule_lookup.join(
        parsed.withColumn(address_col, concat("host", "path")), "left"
    )
    return with_struct_fields(
        joined, let(model.block_probability(), build_verdict)
    ).drop(address_col, rule_col, action_col)
