"""Link similar members within groups, without materializing all pairs or running a large group in one task.

Each group is hash-partitioned into blocks of bounded size, and its most central member, the *pivot*, is
replicated to every block. A task finds the connected components of a block. For a cluster of duplicates this
is enough, since every member connects to the pivot. Only the *unmatched* members, those not connected to the
pivot, are then compared with the other blocks, one block pair at a time, so no edge is missed. That cost is
quadratic for an *oversized* group, one with many blocks of unmatched members, so the caller can supply a more
efficient way to link those groups.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from drivelake.llm.joins import KeySummary
from drivelake.session import as_scratch_table, run_with_metrics

# Approximate block size limits; whichever is reached first applies.
BLOCK_MEMBERS = 512
BLOCK_BYTES = 2 << 20

# A group is oversized if its unmatched members fill more than this many blocks.
MAX_STRAY_BLOCKS = 4

_COMPARE_BATCH_ROWS = 512

# Takes a block's payloads and returns a function that tests which candidate members are similar to a given member.
type Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def _block_count() -> Column:
    return ceil(
        greatest(count("*") / BLOCK_MEMBERS, F.sum(length("payload")) / BLOCK_BYTES)
    )


def _hash_to_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(block_count_col) - 1)


def _merge_labels(
    labels: list[bytes], probing: list[bool], probed: list[bool], is_similar: Callable
) -> list[bytes]:
    """Merge the labels of similar members, keeping the smallest. Pairs that already share a label are skipped."""
    unique_labels = sorted(set(labels))
    label_to_id = {label: label_id for label_id, label in enumerate(unique_labels)}
    label_ids = np.array([label_to_id[label] for label in labels])
    is_candidate = np.array(probed)
    for member in np.flatnonzero(probing):
        is_candidate[member] = False
        candidates = np.flatnonzero(is_candidate & (label_ids != label_ids[member]))
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            merge_mask = np.zeros(len(unique_labels), np.bool_)
            merge_mask[label_ids[matches]] = merge_mask[label_ids[member]] = True
            label_ids[merge_mask[label_ids]] = merge_mask.argmax()
    return [unique_labels[label_id] for label_id in label_ids]


def _compare_in_tiles(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Label each row with its component in its tile (``merged``) and whether that contains the pivot (``settled``)."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _COMPARE_BATCH_ROWS):
                yield from zip(
                    *[
                        column.to_pylist()
                        for column in batch.slice(start, _COMPARE_BATCH_ROWS).columns
                    ]
                )

    def label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile in groupby(iter_rows(batches), itemgetter(0, 1)):
            groups, _, nodes, labels, is_pivot, probing, probed, payloads = zip(*tile)
            merged = _merge_labels(labels, probing, probed, matcher(payloads))
            has_pivot = [is_pivot[0] and label == merged[0] for label in merged]
            yield from zip(
                groups,
                nodes,
                labels,
                [nodes[0] if p else m for p, m in zip(has_pivot, merged)],
                has_pivot,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(label_tiles(batches), 16 * _COMPARE_BATCH_ROWS):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))),
                ["group", "node", "label", "merged", "settled"],
            )

    return (
        rows.repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("is_pivot"), desc("centrality"))
        .select(
            "group", "tile", "node", "label", "is_pivot", "probing", "probed", "payload"
        )
        .mapInArrow(
            process_partition,
            "group BIGINT, node BINARY, label BINARY, merged BINARY, settled BOOLEAN",
        )
    )


def _compute_unmatched_group_sizes(members: DataFrame) -> DataFrame:
    """Return the ``members``, ``blocks`` and ``stray_blocks`` counts of each group with unmatched members."""
    unmatched_sizes = (
        members.filter("NOT settled")
        .groupBy("group")
        .agg(_block_count().alias("stray_blocks"))
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), _block_count().alias("blocks")
    )
    return group_sizes.join(unmatched_sizes, "group")


def _link_across_blocks(
    members: DataFrame, group_sizes: DataFrame, matcher: Matcher
) -> DataFrame:
    """For each group in ``group_sizes``, compare its unmatched members with all its other members."""
    sized_members = KeySummary(group_sizes, "group", "members").join(
        members, spread_by="node"
    )
    probe_side = sized_members.filter("NOT settled").withColumns(
        {"row": _hash_to_block("stray_blocks"), "probing": lit(True)}
    )
    index_side = sized_members.withColumns(
        {"column": _hash_to_block("blocks"), "probing": lit(False)}
    )
    tiled_members = (
        probe_side.withColumn("column", explode(_all_block_ids("blocks")))
        .unionByName(
            index_side.withColumn("row", explode(_all_block_ids("stray_blocks")))
        )
        .selectExpr(
            "*",
            "row * blocks + column AS tile",
            "NOT probing AS probed",
            "false AS is_pivot",
        )
    )
    return (
        _compare_in_tiles(tiled_members, matcher)
        .filter("label != merged")
        .select("label", "merged")
    )


def links_to_pivots(crowds: DataFrame) -> DataFrame:
    """Link every unmatched member of an oversized group to its pivot, without comparing them.

    Suitable for candidate generation that is followed by exact verification.
    """
    return crowds.filter("NOT settled").select("label", "pivot")


def link_within_buckets(
    crowds: DataFrame, buckets: DataFrame, matcher: Matcher
) -> DataFrame:
    """Link oversized groups by comparing only members that share a bucket. Every similar pair must share one.

    ``buckets`` has ``group``, ``circle`` (the bucket id), ``node`` and ``centrality``. If a group's buckets overlap
    so much that they would replicate more payloads than comparing all block pairs, that group falls back to
    block-by-block comparison.
    """
    assignments = buckets.join(
        crowds.select("group", "node", "label", "settled"), ["group", "node"]
    )
    assignments = as_scratch_table(assignments)
    bucket_stats = assignments.groupBy("group", "circle").agg(
        count("*").alias("members"),
        ceil(count_if(~col("settled")) / BLOCK_MEMBERS).alias("stray_blocks"),
        (F.min("label") != F.max("label")).alias("divided"),
    )
    bucket_stats = as_scratch_table(bucket_stats.filter("divided"))
    replication_cost = expr("double(members) * stray_blocks")
    bucketing_costs = bucket_stats.groupBy("group").agg(
        F.sum(replication_cost).alias("in_circles")
    )
    fallback_groups = as_scratch_table(
        _compute_unmatched_group_sizes(crowds)
        .join(bucketing_costs, "group")
        .filter(col("in_circles") > replication_cost)
    )
    selected_buckets = KeySummary(
        bucket_stats.join(fallback_groups, "group", "anti").select("circle", "members"),
        "circle",
        "members",
    )
    members = selected_buckets.join(assignments, spread_by="node").join(
        crowds.select("group", "node", "payload"), ["group", "node"]
    )
    members = as_scratch_table(
        members.selectExpr("circle AS group", "node", "centrality", "payload")
    )
    labels, cross_block_edges = link_similar(members, matcher)
    edges = labels.union(_link_across_blocks(crowds, fallback_groups, matcher))
    return edges if cross_block_edges is None else edges.union(cross_block_edges)


def link_similar(
    members: DataFrame,
    matcher: Matcher,
    link_oversized_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Within each group, link exactly those members that are transitively connected by similar pairs.

    ``members`` is a materialized table of ``group`` (long), ``node`` and ``payload`` (binary), and ``centrality``,
    an estimate of how many members a node is similar to. Returns the new ``label`` (itself a node) of each
    relabelled ``node``, and the pairs of labels to merge, or None if no cross-block comparison is needed.

    ``link_oversized_groups`` receives the members of all oversized groups, each with its current ``label``, its
    ``pivot`` and whether it is connected to that pivot (``settled``). It returns the node pairs to link, which
    replace the cross-block comparison for those groups.
    """
    pivot = F.max(struct("centrality", "node"))["node"].alias("pivot")
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), _block_count().alias("blocks"), pivot
    )
    multi_block_groups = KeySummary(
        group_sizes.filter("blocks > 1"), "group", "members"
    )
    # Single-block groups, the common case, are not in the summary and need no pivot.
    multi_block_members = (
        as_scratch_table(multi_block_groups.pick(members, spread_by="node"))
        if multi_block_groups.largest
        else None
    )
    blocks = members.withColumns({"tile": lit(0).cast("long"), "is_pivot": lit(False)})
    if multi_block_members is not None:
        is_pivot = col("node") == col("pivot")
        tile_ids = when(is_pivot, _all_block_ids("blocks")).otherwise(
            array(_hash_to_block("blocks"))
        )
        tiled_members = multi_block_members.select(
            *members.columns,
            explode(tile_ids).alias("tile"),
            is_pivot.alias("is_pivot"),
        )
        single_block_members = multi_block_groups.join(blocks, "node", "anti")
        blocks = single_block_members.unionByName(tiled_members)
    tile_results = _compare_in_tiles(
        blocks.selectExpr("*", "node AS label", "true AS probing", "true AS probed"),
        matcher,
    )
    linked_nodes = as_scratch_table(
        tile_results.filter("node != merged OR settled").drop("label")
    )
    labels = linked_nodes.filter("node != merged").selectExpr("node", "merged AS label")
    if multi_block_members is None:
        return labels, None
    labelled_members = multi_block_members.select(*members.columns, "pivot").join(
        linked_nodes.distinct(), ["group", "node"], "left"
    )
    labelled_members = labelled_members.withColumns(
        {"label": coalesce("merged", "node"), "settled": expr("settled <=> true")}
    )
    labelled_members, metrics = run_with_metrics(
        as_scratch_table,
        labelled_members.drop("merged"),
        strays=count_if(~col("settled")),
    )
    if not metrics["strays"]:
        return labels, None
    is_oversized = col("stray_blocks") > MAX_STRAY_BLOCKS
    group_sizes, metrics = run_with_metrics(
        as_scratch_table,
        _compute_unmatched_group_sizes(labelled_members),
        crowds=count_if(is_oversized),
    )
    if link_oversized_groups is None or not metrics["crowds"]:
        return labels, _link_across_blocks(labelled_members, group_sizes, matcher)
    oversized_members = KeySummary(
        group_sizes.filter(is_oversized), "group", "members"
    ).pick(labelled_members, spread_by="node")
    oversized_edges = link_oversized_groups(
        as_scratch_table(oversized_members.select(labelled_members.columns))
    )
    return labels, _link_across_blocks(
        labelled_members, group_sizes.filter(~is_oversized), matcher
    ).union(oversized_edges)
