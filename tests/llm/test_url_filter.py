"""URL filter tests. All URLs, labels and rules are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from drivelake.llm.url_filter import (
    NUM_FEATURES,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpora import (
    collect_and_check_passthrough,
    table,
    with_conflicting_columns,
    words,
)

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"
RULES_SCHEMA = "host STRING, path STRING, action STRING"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("com", "/", "allow"),
        ("example.com", "/en/", "block"),
        ("WWW.example.com", "/en/", "allow"),
    ]
    rules += [
        ("tie.org", "/", "allow"),
        ("tie.org", "/", "block"),
        ("all.org", None, "block"),
        (None, "/", "block"),
    ]
    long_path = "/en/" + "é" * 100_000
    cases = [
        (
            "https://example.com/en/1?x=/y#z",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://A.WWW.Example.COM/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://tie.org/", "example.com", "", None, "allow"),
        ("http://É.all.org#/x", "É.all.org", "", "all.org", "block"),
        ("http://all.org:80/", "all.org:80", "/", None, "allow"),
        ("http://tie.org/\nx", "tie.org", "/\nx", "tie.org/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "://")
        ],
    ]
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in cases], "url STRING"),
        "host",
        "rule",
        "action",
    )
    classified_df = classify_urls(
        pages_df,
        fit_url_model(table(spark, [], LABELLED_URLS_SCHEMA)),
        table(spark, rules * 2, RULES_SCHEMA),
    )
    actual = collect_and_check_passthrough(classified_df)
    assert Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == Counter(cases)


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng, names = random.Random(0), words(0, 900)

    def make_labelled_url(name):
        host = rng.choice([name, name, name, f"{name}-casino", f"pills{name}"])
        page = rng.randrange(9999)
        folder = rng.choice(["news", "docs", "blog", "wiki", "warez"])
        return (
            f"https://{host}.example/{folder}/{page}",
            host != name or folder == "warez",
        )

    examples = [
        *map(make_labelled_url, names[:600]),
        (None, True),
        ("https://a.example/", None),
    ]
    held_out_df = table(
        spark, map(make_labelled_url, names[600:]), LABELLED_URLS_SCHEMA
    )
    actual = classify_urls(
        held_out_df,
        fit_url_model(table(spark, examples, LABELLED_URLS_SCHEMA), 400),
        table(spark, [], RULES_SCHEMA),
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in actual) >= 0.98 * len(
        actual
    )
    assert all(row.rule is None and 0 <= row.block_probability <= 1 for row in actual)


def test_handles_empty_input_and_single_class_labels(spark):
    model = fit_url_model(
        table(spark, [("http://a.example/", True)], LABELLED_URLS_SCHEMA)
    )
    rules_df = table(spark, [], RULES_SCHEMA)
    assert not classify_urls(table(spark, [], "url STRING"), model, rules_df).collect()
    assert (
        classify_urls(
            table(spark, [("http://b.example/",)], "url STRING"), model, rules_df
        )
        .first()
        .verdict
        == "block"
    )


def test_probabilities_match_reference_logistic_regression(spark):
    rng = random.Random(0)
    url_parts = [
        (f"{n}{name}.example", rng.choice(["", "/a", f"/{name}/é"]))
        for n, name in enumerate(words(1, 40))
    ]
    labels = np.array([rng.random() < 0.4 for _ in url_parts])
    ngrams = {
        (row, kind, f"^{text}$"[i : i + size])
        for row, host_and_path in enumerate(url_parts)
        for kind, text in zip(("host", "path"), host_and_path)
        for size in (3, 4, 5)
        for i in range(len(text) + 3 - size)
    }
    hashed_df = table(spark, ngrams, "row INT, kind STRING, gram STRING").selectExpr(
        "row", "kind", "hash(kind, gram)"
    )
    entries = {
        (row, kind, hash_value % NUM_FEATURES)
        for row, kind, hash_value in hashed_df.collect()
    }
    feature_counts = Counter(entry[:2] for entry in entries)
    matrix = np.zeros((len(url_parts), NUM_FEATURES))
    for row, kind, feature in entries:
        matrix[row, feature] += feature_counts[row, kind] ** -0.5
    active_features = matrix[:, matrix.any(axis=0)]
    weights = np.zeros(active_features.shape[1])
    bias = 0.0
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-active_features @ weights - bias)) - labels
        weights = weights - 0.03 * (active_features.T @ errors + weights)
        bias = bias - 0.03 * errors.sum()

    examples = [
        (f"https://{host}{path}?query", bool(label))
        for (host, path), label in zip(url_parts, labels)
    ]
    model = fit_url_model(table(spark, examples, LABELLED_URLS_SCHEMA), penalty=1.0)
    classified_rows = classify_urls(
        table(spark, examples, LABELLED_URLS_SCHEMA),
        model,
        table(spark, [], RULES_SCHEMA),
    ).collect()
    actual = list(
        map(
            {
                (row.host, row.path): row.block_probability for row in classified_rows
            }.get,
            url_parts,
        )
    )
    assert actual == pytest.approx(
        1 / (1 + np.exp(-matrix @ model.weights - model.bias)), abs=1e-4
    )
    assert actual == pytest.approx(errors + labels, abs=0.01)


def test_probability_equal_to_threshold_blocks_url(spark):
    pages_df = table(spark, [("http://a.example/",)], "url STRING")
    zero_weight_model = UrlModel(np.zeros(NUM_FEATURES), 0.0)
    (row,) = classify_urls(
        pages_df, zero_weight_model, table(spark, [], RULES_SCHEMA)
    ).collect()
    assert (row.block_probability, row.verdict) == (0.5, "block")
