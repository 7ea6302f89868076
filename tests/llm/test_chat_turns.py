"""Tests for formatting conversations stored as numbered turns. All turns are synthetic."""

import hashlib
import re

import pytest

from drivelake.llm import reply_trees
from drivelake.llm.queries import chat_round_trip
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import physical_plan

TURNS_SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("max_whole_tree_rows", [2, 256])
def test_sorts_null_turns_last_and_keeps_ties_and_duplicates(
    spark, monkeypatch, max_whole_tree_rows
):
    monkeypatch.setattr(reply_trees, "MAX_WHOLE_TREE_ROWS", max_whole_tree_rows)
    turns = [
        (0, "assistant", "z"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (7, "user", "c"),
    ]
    turns.append((None, "assistant", None))
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in reversed(turns)]
    actual = chat_round_trip(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA), "slot", "tie")
    ).collect()
    expected = (
        6,
        sha256("".join(f"{role}\n{text or ''}\n" for _, role, text in turns)),
        1,
        sha256("z"),
    )
    assert {row.conv_id: row[1:5] for row in actual} == dict.fromkeys(
        [1, None], expected
    )


def test_small_conversations_need_a_single_shuffle(spark):
    result_df = chat_round_trip(
        table(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")], TURNS_SCHEMA)
    )
    assert [row.n_turns for row in result_df.collect()] == [2]
    assert (
        len(
            re.findall(
                r"\bExchange \(",
                physical_plan(result_df).partition("== Initial Plan ==")[0],
            )
        )
        == 1
    )
