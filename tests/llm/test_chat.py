"""Tests for formatting conversation trees. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from drivelake.llm import joins
from drivelake.llm.chat import format_conversations, extract_masked_texts, parse_turns
from tests.llm.corpora import make_text, table, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"


def format_and_parse(spark, rows, branches=1):
    """Format the messages and return the parsed turns and loss-span texts, keyed by ``(conv_id, branch)``."""
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA), "turn", "above"),
        branches,
    )
    text_col = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        "branch",
        parse_turns(text_col),
        extract_masked_texts(text_col, col("loss_spans")),
    )
    return {
        (conv_id, branch): (list(map(tuple, turns)), targets)
        for conv_id, branch, turns, targets in parsed_df.collect()
    }


def with_loss_targets(turns):
    return turns, [text for role, text in turns if role == "assistant"]


def test_top_branches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 16)
    rng, rows = random.Random(0), []
    # Build synthetic turns from the template's own delimiters to exercise escaping.
    fragments = [
        "#",
        "### ",
        "\\",
        "</turn>",
        "</turn>\n",
        "<",
        "assistant",
        ": ",
        ":",
        " ",
        "\n",
        "😀",
        "$1",
    ]
    parent_fns = [
        lambda n: n - 1,
        lambda n: 0,
        *[lambda n: rng.randrange(max(n - 4, 0), n)] * 8,
    ]
    for conv_id, parent_fn in enumerate(parent_fns):
        for n in range(37):
            role = rng.choice(
                ["user", "assistant", "assistant", "".join(rng.choices(fragments, k=3))]
            )
            text = "".join(rng.choices(fragments, k=rng.randint(0, 8)))
            rows.append(
                (
                    conv_id,
                    n,
                    parent_fn(n) if n else None,
                    role,
                    text,
                    float(rng.randint(0, 2)),
                )
            )
    paths, leaf_paths = {}, defaultdict(list)
    for row in rows:
        paths[row[:2]] = [*paths.get((row[0], row[2]), []), row]
    for key in paths.keys() - {(row[0], row[2]) for row in rows}:
        leaf_paths[key[0]].append(paths[key])
    expected = {}
    for conv_id, candidates in leaf_paths.items():
        candidates.sort(
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        expected |= {
            (conv_id, n): with_loss_targets([row[3:5] for row in path])
            for n, path in enumerate(candidates[:3], 1)
        }
    rng.shuffle(rows)
    assert format_and_parse(spark, rows, branches=3) == expected


def test_renders_chat_template_and_escapes_delimiters(spark):
    rows = [
        (1, 1, None, "user", r"a\b ### </turn>", 1.0),
        (1, 2, 1, "assistant", "ok", 2.0),
    ]
    (actual,) = format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect()
    assert (
        actual.formatted
        == "### user: a\\\\b #\\## <\\/turn></turn>\n### assistant: ok</turn>\n"
    )
    assert (
        actual.score,
        actual.n_turns,
        [actual.formatted[a:b] for a, b in actual.loss_spans],
    ) == (1.5, 2, ["ok"])


def test_handles_nulls_orphans_cycles_and_duplicates(spark):
    long_text = make_text(0, 100_000).replace("a", "😀")
    rows = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", long_text, float("nan")),
    ]
    rows += [
        (1, 1, 99, "user", "orphan", 0.0),
        (1, 2, 1, "assistant", "", 0.0),
        (1, None, 2, "user", "no id", 9.0),
    ]
    rows += [
        (2, 1, 2, "user", "a", 1.0),
        (2, 2, 3, "user", "b", 1.0),
        (2, 3, 1, "user", "c", 1.0),
    ]
    rows += [(2, 4, 3, "user", "d", 1.0), (2, 5, 5, "user", "e", 1.0)]
    rows += [(3, 1, None, "user", "twice", 1.0)] * 2 + [
        (3, 1, None, "user", "worse", 0.0)
    ]
    assert format_and_parse(spark, rows) == {
        (None, 1): with_loss_targets([("", ""), ("assistant", long_text)]),
        (1, 1): with_loss_targets([("user", "orphan"), ("assistant", "")]),
        (3, 1): with_loss_targets([("user", "twice")]),
    }


def test_empty_input_returns_no_rows(spark):
    assert format_and_parse(spark, []) == {}
