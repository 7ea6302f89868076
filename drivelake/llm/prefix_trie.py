"""Build a trie of shared conversation prefixes and compute the tokens a prefix cache saves in each subtree.

Each turn is hashed to a 128-bit id, and each conversation becomes a row of ids. Rows are range-partitioned into
shards of bounded size, so the members of a node are contiguous. Each task pads its shard to a matrix, sorts it, and
aggregates at every depth. Only nodes on a shard's first or last row can span shards; these *open* nodes are
merged by path.

A long conversation would make the matrix too wide, so it is split into *tiers* of ``TIER_TURNS`` depths. Each row
starts with a *prefix hash* of all turns before its tier, and ends with the first turn of the next tier.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from drivelake.llm.buffers import to_list_array, expand_runs
from drivelake.llm.documents import digest, text_or_empty
from drivelake.operators.lookup import Lookup
from drivelake.operators.ordering import number_rows
from drivelake.session import as_scratch_table, checkpointed, run_with_metrics

TIER_TURNS = 32
SHARD_ROWS = 100_000

_ID_BYTES = 16
_NULL_ID_SQL = f"x'{'00' * _ID_BYTES}'"
_BLOCK_ROWS = 1024
_TOTAL_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_tokens", *_TOTAL_COLUMNS)
_SHARD_NODES_SCHEMA = f"{', '.join(f'{name} BIGINT' for name in _NODE_COLUMNS)}, path BINARY, parent_path BINARY, members ARRAY<BIGINT>"


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix, keyed by ``depth`` and the minimum ``conv_id`` with that prefix.

    ``nodes`` also has the ``parent_conv_id`` (null for the root, the empty prefix), the ``n_tokens`` of the node's
    last turn, the number of conversations that start with it (``n_convs``) and end at it (``n_ends``), its
    ``n_children``, and its subtree's leaf count (``n_leaves``) and tokens saved by caching (``saved_tokens``).
    ``endings`` lists the conversations that end at each node (``members``), in sorted chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def _to_padded_matrix(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Split ``values`` into matrix rows of the given ``widths``, each right-padded with at least one 0."""
    matrix = np.zeros((len(widths), widths.max() + 1), values.dtype)
    matrix[expand_runs(widths)] = values
    return matrix


def _build_shard_nodes(
    batches: Iterator[pa.RecordBatch], tier_turns: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's nodes, deepest first. Open nodes have a ``path``, and their totals exclude all open nodes."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    shard = pa.Table.from_batches(batches)
    paths = shard["path"].to_pylist()
    widths = pc.list_value_length(shard["sizes"]).to_numpy()
    _, ranks = np.unique(
        np.frombuffer(b"".join(paths), f"S{_ID_BYTES}"), return_inverse=True
    )
    ids = _to_padded_matrix(ranks.astype(np.int32) + 1, widths)
    order = np.lexsort((shard["conv_id"].to_numpy(), *ids.T[::-1]))
    ids = ids[order]
    sizes = _to_padded_matrix(pc.list_flatten(shard["sizes"]).to_numpy(), widths)[order]
    conv_ids, tiers, leaf_counts, saved_tokens = (
        shard[name].to_numpy()[order] for name in ("conv_id", "tier", "leaves", "saved")
    )
    is_run_start = np.logical_or.accumulate(
        np.diff(ids, axis=0, prepend=np.int32(-1)) != 0, axis=1
    )

    def get_open_paths(column: int, run_indices: np.ndarray) -> pa.Array:
        boundary_paths = pa.array(
            [paths[row][: _ID_BYTES * (column + 1)] for row in order[[0, -1]]]
        )
        is_open = (run_indices == 0) | (
            run_indices == is_run_start[:, column].sum() - 1
        )
        return boundary_paths.take(pa.array(np.minimum(run_indices, 1), mask=~is_open))

    closed_children = np.zeros(len(ids), np.int64)
    for column in reversed(range(widths.max())):
        run_starts = np.flatnonzero(is_run_start[:, column])
        in_tier = 1 <= column <= tier_turns
        is_node = ids[run_starts, column] > 0
        is_end = (ids[:, column] > 0) & (ids[:, column + 1] == 0) & in_tier
        n_convs = np.diff(run_starts, append=len(ids))
        n_children = np.add.reduceat(closed_children, run_starts)
        is_closed = is_node & (run_starts > 0) & (run_starts < run_starts[-1])
        closed_children[:] = 0
        closed_children[run_starts] = is_closed
        if in_tier:
            leaf_counts[run_starts] += is_closed & (n_children == 0)
            saved_tokens[run_starts] += (
                is_closed * (n_convs - 1) * sizes[run_starts, column]
            )
        is_parent_start = is_run_start[:, max(column - 1, 0)]
        parent_indices = np.cumsum(is_parent_start)[run_starts] - 1
        n_ends = np.add.reduceat(is_end, run_starts, dtype=np.int64)
        nodes = {
            "conv_id": np.minimum.reduceat(conv_ids, run_starts),
            "depth": tiers[run_starts] * tier_turns + column - 1,
            "parent_conv_id": np.minimum.reduceat(
                conv_ids, np.flatnonzero(is_parent_start)
            )[parent_indices],
            "n_tokens": sizes[run_starts, column],
            "n_convs": n_convs,
            "n_ends": n_ends,
            "n_children": n_children,
            "n_leaves": np.add.reduceat(leaf_counts, run_starts),
            "saved_tokens": np.add.reduceat(saved_tokens, run_starts),
            "path": get_open_paths(column, np.arange(len(run_starts))),
            "parent_path": get_open_paths(column - 1, parent_indices),
            "members": to_list_array(conv_ids[is_end], n_ends),
        }
        yield pa.record_batch(nodes).filter(
            is_node if in_tier else is_node & ~is_closed
        )


def _merge_open_nodes(partial_nodes: DataFrame) -> tuple[DataFrame, Lookup]:
    """Merge open nodes across shards, and return them with a lookup of the minimum ``conv_id`` per open path."""
    min_aggregates = (
        F.min(name).alias(name) for name in ("conv_id", "depth", "n_tokens")
    )
    merged = partial_nodes.groupBy("path").agg(
        *min_aggregates, *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    merged = checkpointed(
        merged.withColumn(
            "parent_path", expr(f"substr(path, 1, length(path) - {_ID_BYTES})")
        )
    )
    child_counts = merged.groupBy(col("parent_path").alias("path")).count()
    with_child_counts = merged.join(child_counts, "path", "left").withColumn(
        "n_children", expr("n_children + coalesce(count, 0)")
    )
    open_node_totals = (
        with_child_counts.withColumn("width", expr(f"length(path) div {_ID_BYTES}"))
        .filter(col("width").between(2, TIER_TURNS + 1))
        .withColumn("width", expr("explode(sequence(2, width))"))
        .groupBy(expr(f"substr(path, 1, int(width * {_ID_BYTES})) AS path"))
        .agg(*_node_total_aggregates())
    )
    totals = {
        "n_leaves": expr("n_leaves + leaves"),
        "saved_tokens": expr("saved_tokens + saved"),
    }
    min_conv_ids = Lookup(
        merged.selectExpr("path", "conv_id AS least_member"), ["path"]
    )
    return (
        with_child_counts.join(open_node_totals, "path").withColumns(totals),
        min_conv_ids,
    )


def _node_total_aggregates() -> list[Column]:
    """Return aggregates for the leaves and saved tokens that a group of nodes contributes to its ancestors."""
    return [
        expr("count_if(n_children = 0) AS leaves"),
        expr("sum((n_convs - 1) * n_tokens) AS saved"),
    ]


def _build_trie_from_rows(rows: DataFrame, count: int) -> PrefixTrie:
    """Build a trie from about ``count`` rows, each with the ``leaves`` and ``saved`` totals of its deeper tiers."""
    num_shards = max(
        -(-count // SHARD_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = rows.repartitionByRange(num_shards, "path", "conv_id")
    shard_nodes = as_scratch_table(
        partitioned.mapInArrow(
            partial(_build_shard_nodes, tier_turns=TIER_TURNS), _SHARD_NODES_SCHEMA
        )
    )
    merged_nodes, min_conv_ids = _merge_open_nodes(
        shard_nodes.filter("path IS NOT NULL")
    )
    nodes = shard_nodes.filter("path IS NULL").unionByName(
        merged_nodes, allowMissingColumns=True
    )
    nodes = min_conv_ids.join(nodes.withColumn("path", col("parent_path")), "left")
    parent_conv_id = expr("IF(depth > 0, coalesce(least_member, parent_conv_id), NULL)")
    endings = min_conv_ids.join(shard_nodes.filter("n_ends > 0"), "left")
    return PrefixTrie(
        nodes.withColumn("parent_conv_id", parent_conv_id).select(*_NODE_COLUMNS),
        endings.selectExpr(
            "coalesce(least_member, conv_id) AS conv_id", "depth", "members"
        ),
    )


def _merge_across_tiers(
    rows: DataFrame,
    order: str,
    agg_func: Callable[[str], Column],
    sql_operator: str,
    *names: str,
) -> DataFrame:
    """Replace each named column with its running aggregate over the conversation's preceding rows.

    The aggregate is computed in blocks to avoid sorting a whole conversation in one task.
    """

    def preceding_window(order_by: str, *keys: str) -> Window:
        return (
            Window.partitionBy("conv_id", *keys)
            .orderBy(expr(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    rows = rows.withColumn("block", expr(f"floor(({order}) / {_BLOCK_ROWS})"))
    block_totals = rows.groupBy("conv_id", "block").agg(
        *(agg_func(name).alias(name) for name in names)
    )
    block_offsets = block_totals.withColumns(
        {f"_{name}": agg_func(name).over(preceding_window("block")) for name in names}
    ).drop(*names)
    return (
        rows.join(block_offsets, ["conv_id", "block"])
        .withColumns(
            {
                name: agg_func(name).over(preceding_window(order, "block"))
                for name in names
            }
        )
        .withColumns(
            {
                name: expr(f"coalesce({name}, 0) {sql_operator} coalesce(_{name}, 0)")
                for name in names
            }
        )
        .drop("block", *(f"_{name}" for name in names))
    )


def _tiers_to_path_rows(
    tiers: DataFrame, prefix_hash_sql: str = _NULL_ID_SQL
) -> DataFrame:
    """Concatenate each tier's prefix hash and ``steps`` into one ``path``. The first tier starts with the root."""
    root_sql = f"IF(tier = 0, {_NULL_ID_SQL}, x'')"
    return tiers.selectExpr(
        "conv_id",
        "tier",
        f"aggregate(steps.id, concat({prefix_hash_sql}, {root_sql}), (path, id) -> concat(path, id)) AS path",
        "concat(array_repeat(0L, IF(tier = 0, 2, 1)), steps.size) AS sizes",
        "0L AS leaves",
        "0L AS saved",
    )


def _build_tiered_rows(steps: DataFrame, count: int) -> DataFrame:
    """Split conversations of any length into one row per tier, with totals rolled up from the deeper tiers."""
    sort_columns = ["conv_id", "turn", "id", "size"]
    sorted_steps = steps.repartitionByRange(
        *sort_columns, spark_partition_id()
    ).sortWithinPartitions(sort_columns)
    with_row_ids = as_scratch_table(
        sorted_steps.select(
            "conv_id", "id", "size", monotonically_increasing_id().alias("mark")
        )
    )
    numbered = number_rows(
        with_row_ids,
        ["conv_id"],
        "mark",
        expr(f"mark div {_BLOCK_ROWS}"),
        "depth",
        start=1,
    )
    tier_sql = f"depth div {TIER_TURNS}"
    hash_columns = ("high", "low")
    adjacent_tiers_sql = (
        f"array((depth - 1) div {TIER_TURNS}, (depth + 1) div {TIER_TURNS})"
    )
    tiers = (
        numbered.withColumn(
            "tier", expr(f"explode(array_distinct({adjacent_tiers_sql}))")
        )
        .groupBy("conv_id", "tier")
        .agg(
            expr(
                f"sort_array(collect_list(struct(depth, id, size)) FILTER (WHERE {tier_sql} >= tier)) AS steps"
            ),
            *(
                expr(
                    f"bit_xor(IF({tier_sql} = tier, xxhash64('{name}', depth, id), 0)) AS {name}"
                )
                for name in hash_columns
            ),
        )
    )
    with_prefix_hashes = _merge_across_tiers(
        as_scratch_table(tiers), "tier", bit_xor, "^", *hash_columns
    )
    rows = as_scratch_table(
        _tiers_to_path_rows(
            with_prefix_hashes,
            "unhex(lpad(hex(high), 16, '0') || lpad(hex(low), 16, '0'))",
        )
    )

    # Attribute each deep node's totals to its minimum conv_id, which is also a member of all its ancestors.
    deep_nodes = _build_trie_from_rows(rows.filter("tier > 0"), count).nodes
    tier_totals = deep_nodes.groupBy("conv_id", expr(f"{tier_sql} AS tier")).agg(
        *_node_total_aggregates()
    )
    with_totals = as_scratch_table(
        rows.drop("leaves", "saved").join(tier_totals, ["conv_id", "tier"], "left")
    )
    return _merge_across_tiers(with_totals, "-tier", F.sum, "+", "leaves", "saved")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build the trie of ``turns``, which has an integer ``conv_id``, a sortable ``turn``, ``role`` and ``text``.

    ``conversations`` may list additional ``conv_id`` values, which end at the root if they have no turns.
    ``tokens`` is a turn's token count, by default the UTF-8 byte length of its text; it must match for equal turns.

    A null role or text is treated as empty, and a null turn sorts first. Rows with the same ``turn``, including
    duplicates, count as separate turns and are ordered deterministically by content. Extra columns and rows with a
    null ``conv_id`` are ignored. Texts and conversations may be of any length. Empty input yields no nodes, not
    even a root.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    conv_id = col("conv_id").cast("long")
    steps = turns.select(
        conv_id,
        "turn",
        digest(concat_ws(":", length(role), role, text_or_empty())).alias("id"),
        coalesce(octet_length(text_or_empty()) if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("size"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    steps = as_scratch_table(steps.filter("conv_id IS NOT NULL"))

    tier_counts = steps.groupBy("conv_id").agg(
        expr(f"(count(id) + 1) div {TIER_TURNS} + 1 AS tiers")
    )
    tier_counts, metrics = run_with_metrics(
        as_scratch_table,
        tier_counts,
        rows=F.sum("tiers"),
        tiered=expr("sum(IF(tiers > 1, tiers, 0))"),
    )
    tiered_rows = None
    if metrics["tiered"]:
        long_conversations = Lookup(
            tier_counts.filter("tiers > 1").select("conv_id"), ["conv_id"]
        )
        tiered_rows = _build_tiered_rows(
            long_conversations.join(steps.filter("id IS NOT NULL"), "semi"),
            metrics["tiered"],
        )
        steps = long_conversations.join(steps, "anti")
    sorted_steps_sql = "sort_array(collect_list(struct(turn, id, size)) FILTER (WHERE id IS NOT NULL)) AS steps"
    rows = _tiers_to_path_rows(
        steps.groupBy("conv_id").agg(expr("0L AS tier"), expr(sorted_steps_sql))
    )
    return _build_trie_from_rows(
        rows if tiered_rows is None else rows.unionByName(tiered_rows),
        metrics["rows"] or 0,
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute each node's ``ends_sha256`` over the sorted, comma-separated ids of the conversations that end there.

    SHA-256 digests cannot be merged, so a node's chunks are serialized in parallel, then streamed through one hash.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for (conv_id, depth), node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            hasher = hashlib.sha256(next(node_chunks)[2].encode())
            for *_, text in node_chunks:
                hasher.update(f",{text}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(iter_digests(batches), 10_000)
        )

    text_sql = "concat_ws(',', CAST(members AS ARRAY<STRING>)) AS text"
    serialized = endings.selectExpr("conv_id", "depth", text_sql, "members[0] AS at")
    sorted_chunks = (
        serialized.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "at")
        .drop("at")
    )
    return sorted_chunks.mapInArrow(
        iter_digest_batches, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING"
    )
