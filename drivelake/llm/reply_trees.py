"""Select the best root-to-leaf branches of reply trees, using only built-in DataFrame functions.

Pointer jumping with self-joins doubles each message's ancestor distance per round while accumulating depth and
score, so a thread of n replies takes log n rounds. Leaves are then ranked, and only the selected ones are expanded
into paths, using the ancestor tables from those rounds. No row ever holds a full path, and these steps use only ids
and scores. Texts are shuffled once, to the task that assembles their conversation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    nanvl,
    row_number,
    struct,
    xxhash64,
)

from drivelake.llm.joins import KeySummary
from drivelake.operators.lookup import Lookup
from drivelake.session import as_scratch_table, run_with_metrics

# Conversations with more rows than this are pruned to their selected branches before being shuffled to a single task.
MAX_WHOLE_TREE_ROWS = 256


def _node_key() -> Column:
    return struct("conv_id", col("message_id").alias("id")).alias("node")


def _score() -> Column:
    return coalesce(nanvl(col("score").cast("double"), lit(None)), lit(0.0)).alias(
        "score"
    )


def turns_to_reply_chain(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert turns to the ``messages`` and ``texts`` inputs of :func:`select_best_branches`.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row replies to the previous one, ordered by turn,
    role and text, with nulls last. Duplicate rows are retained. Message ids are derived from the turn number, so
    texts only need shuffling to break ties between rows with the same turn.
    """
    turn_counts = as_scratch_table(turns.groupBy("conv_id", "turn").count())
    turn_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"))
    message_exprs = (
        "conv_id",
        "xxhash64(turn, bigint(tie)) AS message_id",
        "1D AS score",
    )
    messages = (
        turn_counts.withColumn(
            "previous", lag(xxhash64("turn", "count")).over(turn_window)
        )
        .withColumn("tie", expr("explode(sequence(1L, count))"))
        .selectExpr(
            *message_exprs,
            "IF(tie > 1, xxhash64(turn, tie - 1), previous) AS parent_id"
        )
    )
    turn_key = xxhash64("conv_id", "turn").alias("slot")
    tied_turns = Lookup(turn_counts.filter("count > 1").select(turn_key), ["slot"])
    keyed_turns = turns.select("conv_id", "turn", "role", "text", turn_key)
    tie_rank = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy(
            *map(asc_nulls_last, ("role", "text"))
        )
    )
    texts = (
        tied_turns.join(keyed_turns, "anti")
        .withColumn("tie", lit(1))
        .union(tied_turns.join(keyed_turns, "semi").withColumn("tie", tie_rank))
    )
    return messages, texts.selectExpr(*message_exprs, "role", "text")


def _join_ancestors(
    descendants: DataFrame, ancestors: DataFrame, spread_by: str
) -> DataFrame:
    """Left-join ``descendants`` to ``ancestors`` on ``above``, handling skew when many rows share an ancestor."""
    referenced_ancestors = (
        descendants.groupBy("above")
        .agg(count("*").alias("wanted"))
        .join(ancestors, "above", "left")
    )
    return (
        KeySummary(referenced_ancestors, "above", "wanted")
        .join(descendants, spread_by)
        .drop("wanted")
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build one table per round. In round k, a ``node``'s ``turns`` and ``total`` score cover up to 2 ** k messages.

    ``above`` is the next ancestor after those. It is null once the node reaches its root; later rounds omit the node.
    """
    parent_key = struct(
        "node.conv_id",
        col("parent_id").cast(nodes.schema["node"].dataType["id"].dataType).alias("id"),
    )
    edges = nodes.select("node", parent_key.alias("above"), "score")
    ancestor_table = _join_ancestors(
        edges, nodes.selectExpr("node AS above", "true AS present"), "node"
    ).selectExpr(
        "node", "IF(present, above, NULL) AS above", "1L AS turns", "score AS total"
    )
    ancestor_tables = []
    while True:
        ancestor_table, metrics = run_with_metrics(
            as_scratch_table, ancestor_table, rows=count("*"), climbing=count("above")
        )
        ancestor_tables.append(ancestor_table)
        # In a forest, at least one node reaches its root in every round. If none does, the rest lead into cycles.
        if metrics["climbing"] in (0, metrics["rows"]):
            return ancestor_tables
        latest_state = reduce(
            DataFrame.union,
            [table.filter("above IS NULL") for table in ancestor_tables[:-1]],
            ancestor_table,
        )
        ancestors = latest_state.selectExpr(
            "node AS above", "struct(above, turns, total) AS next"
        )
        ancestor_table = _join_ancestors(
            ancestor_table.filter("above IS NOT NULL"), ancestors, "node"
        ).selectExpr(
            "node",
            "next.above",
            "turns + next.turns AS turns",
            "total + next.total AS total",
        )


def _join_texts(path: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` to the selected nodes. The result is partitioned by conversation."""
    tree_key = xxhash64("conv_id").alias("tree")
    payload = struct(_score(), "role", "text").alias("said")
    payloads = texts.filter("message_id IS NOT NULL").select(
        tree_key, _node_key(), payload
    )
    max_payload = F.max("said").alias("said")
    large_trees = Lookup(
        payloads.groupBy("tree").count().filter(col("count") > MAX_WHOLE_TREE_ROWS),
        ["tree"],
    )
    pruned_payloads = (
        large_trees.join(payloads, "semi").groupBy("node").agg(max_payload)
    )
    pruned_payloads = pruned_payloads.join(
        large_trees.join(path.select(xxhash64("node.conv_id").alias("tree"), "node")),
        "node",
        "semi",
    )
    positions = path.selectExpr("node", "struct(branch, score, turn) AS place")
    return (
        pruned_payloads.union(large_trees.join(payloads, "anti").drop("tree"))
        .unionByName(positions, allowMissingColumns=True)
        .select("node.*", "said", "place")
        .repartition("conv_id")
        .withColumn("said", F.max("said").over(Window.partitionBy("conv_id", "id")))
        .filter("place IS NOT NULL")
        .select("conv_id", "place.*", "said.role", "said.text")
    )


def select_best_branches(
    messages: DataFrame, branches: int = 1, texts: DataFrame | None = None
) -> DataFrame:
    """Return the turns of each conversation's highest-scoring branches.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns
    are ignored. Roles and texts may instead be passed in ``texts``, which needs the same columns except
    ``parent_id``. The result has ``conv_id``, ``branch``, ``score``, ``turn``, ``role`` and ``text``.

    A branch is a root-to-leaf path, scored by the mean of its message scores. Branches are numbered from 1 by
    descending score, with ties broken by longer path and then by smaller leaf id. Turns are numbered from 0.

    Null and NaN scores count as 0, and a null conversation id is treated as a regular id. A message with a null
    or missing parent is a root. Duplicate ids are merged: among the rows with the highest score, the maximum
    parent and the maximum (role, text) are used. Messages without an id, or whose ancestors form a cycle, are
    excluded. Empty input returns no rows.
    """
    best_edge = F.max(struct(_score(), "parent_id")).alias("link")
    nodes = (
        messages.filter("message_id IS NOT NULL")
        .groupBy(_node_key())
        .agg(best_edge)
        .select("node", "link.*")
    )
    ancestor_tables = _build_ancestor_tables(as_scratch_table(nodes))
    rooted_nodes = reduce(
        DataFrame.union, [table.filter("above IS NULL") for table in ancestor_tables]
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("turns"), "node.id"
    )
    path = (
        rooted_nodes.join(
            ancestor_tables[0].selectExpr("above AS node").distinct(), "node", "anti"
        )
        .withColumn("score", col("total") / col("turns"))
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
        .selectExpr("node", "branch", "score", "turns - 1 AS turn")
    )
    # Every distance from the leaf is a unique sum of distinct powers of two, so each message is visited exactly once.
    for table in reversed(ancestor_tables[:-1]):
        jumps = table.filter("above IS NOT NULL").select("node", "above", "turns")
        node_and_ancestor = "inline(array(struct(node, turn), struct(above AS node, turn - turns AS turn)))"
        path = (
            path.join(jumps, "node", "left")
            .selectExpr("branch", "score", node_and_ancestor)
            .filter("node IS NOT NULL")
        )
    return _join_texts(as_scratch_table(path), messages if texts is None else texts)
