"""Prefix trie tests. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from drivelake.llm import prefix_trie
from drivelake.llm.prefix_trie import build_prefix_trie
from drivelake.llm.queries import build_trie_report
from drivelake.operators.lookup import BROADCAST_SETTING
from tests.llm.corpora import table, with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING"


def reference_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Compute the expected trie report rows from an in-memory dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for path, ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not children[path]
            saved_tokens[path[:depth]] += (
                (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
            )
    rows = []
    for path, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        counts = len(ids), len(children[path]), leaf_counts[path], saved_tokens[path]
        parent = ids_by_prefix[path[:-1]][0] if path else None
        rows.append(
            (
                ids[0],
                len(path),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda row: row[:2])


def collect_trie_report(turns_df, conversations_df=None) -> list[tuple]:
    return sorted(
        map(
            tuple,
            build_trie_report(build_prefix_trie(turns_df, conversations_df)).collect(),
        ),
        key=lambda row: row[:2],
    )


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, 3 * turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def make_branching_conversations(count: int, max_segment_turns: int) -> dict:
    """Generate conversations that each extend a prefix of an earlier one or duplicate it entirely."""
    rng = random.Random(max_segment_turns)
    conversations = {}
    for conv_id in rng.sample(range(-500, 500), count):
        base_turns = rng.choice([[], *conversations.values()])
        new_turns = [
            (rng.choice("ua"), rng.choice(["", "é", "hi"]))
            for _ in range(rng.choice([0, 1, max_segment_turns]))
        ]
        conversations[conv_id] = (
            base_turns[: rng.randint(0, max_segment_turns)] + new_turns
        )[: rng.randint(0, 2 * max_segment_turns)]
    return conversations


@pytest.mark.parametrize(
    ("tier_turns", "longest", "broadcast_bytes"),
    [(32, 6, 1 << 20), (3, 9, 0), (32, 70, 1 << 20)],
)
def test_trie_matches_reference_implementation(
    spark, monkeypatch, setting, tier_turns, longest, broadcast_bytes
):
    monkeypatch.setattr(prefix_trie, "TIER_TURNS", tier_turns)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 40)
    monkeypatch.setattr(prefix_trie, "_BLOCK_ROWS", 2)
    setting(BROADCAST_SETTING, broadcast_bytes)
    conversations = make_branching_conversations(200, longest)
    conversations_df = table(spark, zip(conversations), "conv_id BIGINT")
    assert collect_trie_report(
        make_turns_df(spark, conversations), conversations_df
    ) == reference_trie_report(conversations)


def test_heavily_duplicated_conversation_is_sharded_but_remains_one_node(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 100)
    conversations = {
        n: [("user", "hi"), ("assistant", "hello" if n % 3 else str(n))]
        for n in range(1200)
    }
    trie = build_prefix_trie(make_turns_df(spark, conversations))
    member_lists = [row.members for row in trie.endings.filter("conv_id = 1").collect()]
    assert len(member_lists) > 5 and max(map(len, member_lists)) < 200
    assert sorted(
        map(tuple, build_trie_report(trie).collect()), key=lambda row: row[:2]
    ) == reference_trie_report(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "ü" * 1_000_000
    rows = [
        (1, 0, "a", "bc"),
        (2, 0, "ab", "c"),
        (3, None, None, None),
        (3, -5, "a", long_text),
        (None, 0, "a", "x"),
    ]
    rows += [
        (4, 7, "", ""),
        (4, 8, "a", long_text),
        (5, 0, "a", "bc"),
        (5, 0, "a", "bc"),
    ]
    conversations = {1: [("a", "bc")], 2: [("ab", "c")], 5: [("a", "bc")] * 2}
    conversations |= dict.fromkeys([3, 4], [("", ""), ("a", long_text)])
    assert collect_trie_report(
        with_conflicting_columns(
            table(spark, rows, TURNS_SCHEMA), "id", "size", "depth"
        )
    ) == reference_trie_report(conversations)

    tied_rows = [
        (1, 0, "a", "x"),
        (1, 0, "a", "yy"),
        (2, 0, "a", "yy"),
        (2, 0, "a", "x"),
    ]
    nodes = build_prefix_trie(
        table(spark, tied_rows, TURNS_SCHEMA), tokens=lit(10)
    ).nodes.collect()
    assert sorted(
        (node.depth, node.n_convs, node.n_ends, node.saved_tokens) for node in nodes
    ) == [(0, 2, 0, 20), (1, 2, 0, 20), (2, 2, 2, 10)]


def test_empty_input_returns_no_nodes_and_empty_conversations_return_root(spark):
    assert collect_trie_report(table(spark, [], TURNS_SCHEMA)) == []
    conversations_df = table(spark, [(9,), (10,), (9,)], "conv_id INT")
    assert collect_trie_report(
        table(spark, [], TURNS_SCHEMA), conversations_df
    ) == reference_trie_report({9: [], 10: []})
