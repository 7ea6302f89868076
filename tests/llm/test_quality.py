import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from drivelake.llm import quantiles, queries
from drivelake.llm.ordinal import SparseRows, fit_ordinal
from drivelake.llm.quality_model import (
    NUM_FEATURES,
    QualityModel,
    fit_quality_models,
    grade_documents,
    extract_text_features,
)
from drivelake.llm.quality_rules import RULES, apply_quality_rules
from drivelake.llm.tables import read_table
from tests.llm.corpora import (
    split_on_whitespace,
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
    words,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
RATINGS_SCHEMA = "doc_id BIGINT, grade INT"


def reference_counts(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "é😀",
        "#|",
        "eightchr",
        "eightchr\x00",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a",
        make_text(1, 49),
        make_text(1, 50),
        f"{make_text(2, 100_000)}\n{make_text(2, 7)}",
    ]
    texts += [
        f"{make_text(3, 15)} {make_text(3, 15)} {make_text(4, 30)}",
        f"{make_text(3, 15)} {make_text(3, 15)} {make_text(4, 29)}",
    ]
    rows = [
        (i % 140 or None, text, rng.choice(["en", None]), None)
        for i, text in enumerate(texts)
    ]
    rows.append(rows[1])
    actual = collect_and_check_passthrough(
        apply_quality_rules(
            with_conflicting_columns(
                table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), "kept", "n_words"
            )
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert counts == reference_counts(row.text) and not (
            row.base_failed and row.kept
        )


def test_thresholds_are_per_language_and_source_with_fallback_for_small_groups(spark):
    def make_compound_text(seed):
        return " ".join(word * 3 for word in words(seed, 80))

    def make_markup_text(seed):
        return " ".join(f"<{word[2:]}>" for word in words(seed, 80))

    rows = [
        (n, make_text(n, 80), "en", "news") for n in (*range(150), *range(1000, 1500))
    ]
    rows += [(200 + n, make_compound_text(n), "de", "news") for n in range(40)]
    rows += [(300 + n, make_markup_text(n), "en", "code") for n in range(40)]
    rows += [
        (-1, make_compound_text(90), "en", "news"),
        (-2, make_markup_text(91), "en", "news"),
        (-3, make_text(92, 80), "de", "news"),
    ]
    rows += [
        (-4, make_compound_text(93), "de", "tiny"),
        (-5, make_compound_text(94), "en", "tiny"),
        (-6, make_compound_text(95), None, None),
    ]
    rejected_df = (
        apply_quality_rules(table(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == dict.fromkeys(
        [-1, -3, -5, -6], ["word_length"]
    ) | {-2: ["symbols"]}


def make_text_with_symbols(seed: int, n_symbols: int, length: int = 100) -> str:
    return " ".join(
        f"#{word[1:]}" if i < n_symbols else word
        for i, word in enumerate(words(seed, length))
    )


def test_equal_quartiles_with_different_tails_give_different_thresholds(spark):
    counts_by_source = {
        "short tail": [0] * 80 + [2] * 20 + [15],
        "long tail": [0] * 80 + [8] * 20 + [15],
    }
    rows = [
        (n, make_text_with_symbols(n, count), "en", source)
        for source, counts in counts_by_source.items()
        for n, count in enumerate(counts)
    ]
    rejected_df = (
        apply_quality_rules(table(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
        .filter("NOT kept")
        .select("doc_id", "source")
    )
    assert rejected_df.collect() == [(100, "short tail")]


def test_metric_equal_to_threshold_passes_in_small_corpus(spark):
    rows = [(n, make_text_with_symbols(n, n // 19), "en", None) for n in range(20)]
    result_df = apply_quality_rules(
        table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), rules=RULES[1:2], spreads=0
    )
    assert [row.doc_id for row in result_df.collect() if not row.kept] == [19]


def test_rule_results_match_exact_quantiles_within_sketch_error(spark):
    def make_noisy_text(seed: int, scale: float) -> str:
        text = make_text_with_symbols(
            seed, int(scale * rng.paretovariate(0.9)) - 1, rng.randint(60, 300)
        )
        text = text.replace("a", "a" * (1 if seed % 20 else seed // 10))
        n_uppercase, n_repeated = (int(20 * rng.paretovariate(0.8)) for _ in range(2))
        return (
            f"{text[:n_uppercase].upper()}{text[n_uppercase:]} {text[-n_repeated:]}"
            + "\nagain" * int(rng.paretovariate(1.5))
        )

    def reference_thresholds(row, rule) -> np.ndarray:
        """Return the lower threshold, the upper threshold and the sketch error tolerance."""
        blended = None
        probabilities = [0.1, 0.25, 0.5, 0.75, 0.9]
        for depth in range(3):
            group = [
                other for other in actual if other[2 : 2 + depth] == row[2 : 2 + depth]
            ]
            values = [
                (other[rule.count] / other[rule.per], rule.step / other[rule.per])
                for other in group
            ]
            (*lower_quantiles, median, p75, p90), resolutions = np.quantile(
                values, probabilities, 0, method="inverted_cdf"
            ).T
            resolution = resolutions[-1]
            deviations = np.abs(np.array([lower_quantiles, [p90, p75]]) - median)
            tails = np.minimum(deviations[:, 0], 4 * (deviations[:, 1] + resolution))
            error = 19 * resolution + (
                32 * p75 if tails[1] < deviations[1, 0] else 7 * p90
            )
            group_thresholds = np.append(
                median + [-1, 1] * (tails + 3 * (tails + resolution)), error
            )
            blended = (
                group_thresholds
                if blended is None
                else blended + min(len(group) / 30, 1) * (group_thresholds - blended)
            )
        return blended * [1, 1, quantiles.RELATIVE_ERROR]

    rng = random.Random(0)
    groups = (
        [("en", "a", 1)] * 200
        + [("en", "b", 6)] * 29
        + [("en", "c", 2)] * 31
        + [("de", None, 3)] * 12
    )
    rows = [
        (n, make_noisy_text(n, scale), lang, source)
        for n, (lang, source, scale) in enumerate(groups)
    ]
    actual = (
        apply_quality_rules(table(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
        .filter("NOT base_failed")
        .collect()
    )
    unambiguous_counts = Counter()
    for rule in RULES:
        thresholds_by_group = {
            group: reference_thresholds(row, rule)
            for group, row in {row[2:4]: row for row in actual}.items()
        }
        for row in actual:
            (low, high, error), value = (
                thresholds_by_group[row[2:4]],
                row[rule.count] / row[rule.per],
            )
            excess = max(value - high, low - value) if rule.two_sided else value - high
            if abs(excess) > error:
                assert (rule.name in row.failed_rules) == (excess > 0) and row.kept == (
                    not row.failed_rules
                )
                unambiguous_counts[excess > 0] += 1
    assert unambiguous_counts[True] > 10 and unambiguous_counts.total() > 0.99 * len(
        RULES
    ) * len(actual)


def test_merged_shard_sketches_give_accurate_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1600), np.zeros(400))
    rows = [("all", i % 7, value) for i, value in enumerate(values)]
    df = table(spark, rows, "kind STRING, shard INT, value DOUBLE")
    sketches_df = quantiles.sketch(df, ["kind", "shard"], col("value"))
    (actual,) = quantiles.estimate_quantiles(
        sketches_df, ["kind"], low=0.1, middle=0.5, high=0.99
    ).collect()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx([2000, *exact], rel=quantiles.RELATIVE_ERROR)


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) < 0.4
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    blocks = [
        SparseRows(part.sum(axis=1), part.nonzero()[1], np.ones(part.sum()))
        for part in np.split(features, 4)
    ]
    fitted = fit_ordinal(blocks, levels, 3, penalty=0.01)
    assert np.concatenate(fitted) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.1
    )


def plain_features(text: str) -> dict:
    """Return a text's features keyed by the raw feature instead of its hash."""
    vocabulary = set(re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()))
    tokens = text.encode().split()
    stems = {
        ("stem", word[:size])
        for word in vocabulary
        for size in (4, 6)
        if len(word) > size
    }
    bigrams = list(zip(tokens, tokens[1:]))
    shape_counts = Counter()
    for i, word in enumerate(tokens):
        char_classes = re.sub(
            rb"\d",
            b"0",
            re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", word)),
        )
        shape_counts[
            char_classes[0],
            char_classes[-1],
            i < len(bigrams) and bigrams[i] in bigrams[:i],
        ] += 1
    style_features = {
        shape: 4 * (count / len(tokens)) ** 0.5 for shape, count in shape_counts.items()
    }
    return dict.fromkeys(vocabulary | stems, len(vocabulary) ** -0.25) | style_features


def test_feature_hashing_preserves_inner_products():
    rng = random.Random(0)
    vocabulary = [
        *words(0, 12),
        "Straße",
        "STRASSE!",
        "1984",
        "(grumble)",
        "grumbling",
        "a-b",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(12)]
    sparse_rows = extract_text_features(pa.array(texts))
    unhashed = list(map(plain_features, texts))
    hashed = np.array(
        [
            sparse_rows.column_sums(unit_vector, NUM_FEATURES)
            for unit_vector in np.eye(len(texts))
        ]
    )
    expected = [
        [
            sum(value * other.get(name, 0) for name, value in features.items())
            for other in unhashed
        ]
        for features in unhashed
    ]
    assert hashed @ hashed.T == pytest.approx(np.array(expected), rel=1e-5)


def test_grades_match_cumulative_link_model_and_threshold_is_inclusive(spark):
    texts = [make_text(seed, 30) for seed in range(5)]
    weights = np.random.default_rng(0).normal(0, 0.3, NUM_FEATURES)
    docs = table(spark, enumerate(texts))
    grades = np.array([1, 3, 8])
    thresholds = np.array([-1.0, 0.0])
    tail_probabilities = 1 / (
        1
        + np.exp(
            thresholds - extract_text_features(pa.array(texts)).times(weights)[:, None]
        )
    )
    actual = sorted(
        grade_documents(
            docs, [QualityModel(grades, thresholds, weights)], min_grade=8
        ).collect()
    )
    assert [row.expected_grade for row in actual] == pytest.approx(
        1 + tail_probabilities @ [2, 5]
    )
    assert [row.tail_probability for row in actual] == pytest.approx(
        tail_probabilities[:, 1]
    )
    boundary_rows = grade_documents(
        docs, [QualityModel(grades, thresholds, 0 * weights)], min_grade=8
    ).collect()
    assert {(row.tail_probability, row.kept) for row in boundary_rows} == {(0.5, True)}


def test_held_out_documents_are_graded_correctly(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    ratings = queries.ratings_from_labels(read_table(spark, large_dir, "labels"))
    models = fit_quality_models(
        docs, ratings.filter("doc_id % 4 != 0"), queries.RATING_SCALES
    )
    graded_df = grade_documents(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), models, queries.GOOD
    )
    grade_stats_df = graded_df.groupBy("grade").agg(
        avg(col("kept").cast("int")), avg("expected_grade")
    )
    low_quality, toxic, good = sorted(grade_stats_df.collect())
    assert low_quality[1] < 0.03 and toxic[1] < 0.03 and good[1] > 0.98
    assert low_quality[2] < 0.2 < toxic[2] < 1.5 < good[2]


def test_unseen_word_form_is_scored_by_its_stem(spark):
    def make_doc_text(doc_id):
        return f"{make_text(doc_id, 80)} {'grumblo' * (doc_id % 2)}{words(1000 + doc_id, 1)[0]}"

    docs = table(spark, [(n, make_doc_text(n)) for n in range(200)])
    models = fit_quality_models(
        docs, table(spark, [(n, 1 - n % 2) for n in range(120)], RATINGS_SCHEMA)
    )
    assert all(
        row.kept == (row.doc_id % 2 == 0)
        for row in grade_documents(docs, models, min_grade=1).collect()
    )


def test_classifier_handles_edge_case_rows_and_ratings(spark):
    casing_by_grade = {1: str.upper, 3: str.title, 5: str.lower}
    rows = [(n, casing_by_grade[1 + 2 * (n % 3)](make_text(n, 60))) for n in range(90)]
    ratings = [(n, 1 + 2 * (n % 3)) for n in range(60)] + [
        (0, 5),
        (None, 5),
        (61, None),
        (999, 1),
        (100, 1),
    ]
    rows += [
        rows[2],
        (100, None),
        (101, ""),
        (None, make_text(1, 60)),
        (104, make_text(2, 120_000)),
    ]
    docs = with_conflicting_columns(table(spark, rows), "grade", "kept")
    (model,) = fit_quality_models(
        docs, table(spark, ratings, RATINGS_SCHEMA), max_examples=50
    )
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    actual = collect_and_check_passthrough(grade_documents(docs, [model], min_grade=5))
    assert len(actual) == len(rows)
    assert all(row.kept == bool(row.text and row.text.islower()) for row in actual)
    assert {
        (row.expected_grade, row.tail_probability) for row in actual if not row.text
    } == {(1, 0)}


def test_empty_tables(spark):
    models = fit_quality_models(table(spark, []), table(spark, [], RATINGS_SCHEMA))
    assert [
        row[2:]
        for row in grade_documents(table(spark, [(1, "any")]), models, 1).collect()
    ] == [(None, None, True)]
    assert not grade_documents(table(spark, []), models, 1).collect()
    assert not apply_quality_rules(table(spark, [], SOURCED_DOCUMENTS_SCHEMA)).collect()
