"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Identical texts are collapsed into one node with one sketch.
2. Nodes whose sketches share a band and agree in most other registers form *candidate groups*.
3. Each group's texts are fetched once, and exact similarity splits the group into duplicate clusters.

Steps 2 and 3 avoid materializing a row per pair; see :mod:`drivelake.llm.linking`. A bucket with many texts just
below the threshold becomes one large group, which step 3 splits using :mod:`drivelake.llm.rare_shingles`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    to_json,
)

from drivelake.llm.buffers import to_struct_array, make_sliced_udf, sizes_to_offsets
from drivelake.llm.documents import (
    digest,
    document_key,
    document_rank,
    unused_column_name,
    text_or_empty,
    left_join_fields,
)
from drivelake.llm.graph import find_connected_components
from drivelake.llm.joins import KeySummary, prefilter_by_bitmap
from drivelake.llm.linking import link_similar, links_to_pivots, link_within_buckets
from drivelake.llm.probminhash import (
    ExactSimilarity,
    compute_sketches,
    extract_weighted_shingles,
)
from drivelake.llm.rare_shingles import build_candidate_blocks
from drivelake.session import as_scratch_table, run_with_metrics
from drivelake.sources.scratch import materialize_and_clean_up

# Sketches reject a pair only if its estimated similarity is this many standard errors below the threshold.
_MARGIN_STD_ERRORS = 4.5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair of similarity s shares no band with probability (1 - s ** band_registers) ** bands. With the
    defaults that is 5 in a million at the threshold, and under 1 in 10 ** 13 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sketch(self, texts: pa.Array) -> pa.Array:
        sketches = compute_sketches(
            extract_weighted_shingles(texts, self.shingle_words), self.registers
        )
        return pa.array([row.tobytes() for row in sketches], pa.binary())

    def shingle_shares(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingles with their weights normalized to sum to 1."""
        hashes, weights, sizes = extract_weighted_shingles(texts, self.shingle_words)
        offsets = sizes_to_offsets(sizes)
        normalized_weights = weights / np.repeat(
            np.add.reduceat(weights, offsets[:-1]), sizes
        )
        return pa.ListArray.from_arrays(
            offsets,
            to_struct_array(shingle=hashes.view(np.int64), share=normalized_weights),
        )

    def by_sketch(
        self, payloads: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an approximate matcher that accepts any pair of sketches that could reach the threshold."""
        sketches = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            -1, self.registers
        )
        expected_matches = self.threshold * self.registers
        min_matches = expected_matches - _MARGIN_STD_ERRORS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda member, others: (sketches[others] == sketches[member]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def by_text(self, payloads: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact matcher for payloads that consist of a sketch followed by its text."""
        sketch_matcher = self.by_sketch(
            [payload[: self.registers] for payload in payloads]
        )
        texts = pa.array(
            [payload[self.registers :] for payload in payloads], pa.large_binary()
        )
        similarity = ExactSimilarity(
            extract_weighted_shingles(texts, self.shingle_words)
        )

        def is_similar(member: int, others: np.ndarray) -> np.ndarray:
            matches = sketch_matcher(member, others)
            if matches.any():
                matches[matches] = (
                    similarity(member, others[matches])
                    >= self.threshold - _ROUNDING_TOLERANCE
                )
            return matches

        return is_similar


def _find_candidate_groups(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the candidate ``group`` and ``centrality`` of each node whose sketch matches another node's."""
    band_width = likeness.band_registers
    bands = nodes.select(
        "node",
        "sketch",
        explode(sequence(lit(0), lit(likeness.bands - 1))).alias("band"),
    )
    bands = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {band_width} + 1, {band_width})) AS group",
    )
    buckets = KeySummary(
        bands.groupBy("group").count().filter("count > 1"), "group", "count"
    )
    # Centrality favors the original of many near copies, since it shares the most buckets with them.
    colliding = buckets.pick(bands, spread_by="node").groupBy("node")
    colliding = colliding.agg(
        F.sum("count").alias("centrality"), collect_list("group").alias("groups")
    )
    colliding = as_scratch_table(colliding.join(nodes, "node"))
    members = colliding.selectExpr(
        "explode(groups) AS group", "node", "centrality", "sketch AS payload"
    )
    labels, extra_links = link_similar(
        as_scratch_table(members), likeness.by_sketch, links_to_pivots
    )
    components = find_connected_components(
        labels if extra_links is None else labels.union(extra_links)
    )
    node_groups = components.selectExpr(
        "explode(array(node, root)) AS node", "xxhash64(root) AS group"
    ).distinct()
    return as_scratch_table(colliding.drop("groups").join(node_groups, "node"))


def _link_large_groups(crowds: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return verified links within candidate groups in which many members do not match the pivot."""
    shingle_shares_udf = make_sliced_udf(
        likeness.shingle_shares, "ARRAY<STRUCT<shingle: BIGINT, share: DOUBLE>>"
    )
    text = substr("payload", lit(likeness.registers + 1))
    shingles = as_scratch_table(
        crowds.select("group", "node", inline(shingle_shares_udf(text)))
    )
    # The member with the most remaining shingle weight is the most likely to match the others.
    blocks = build_candidate_blocks(shingles, likeness.threshold).withColumnRenamed(
        "remaining", "centrality"
    )
    return link_within_buckets(crowds, blocks, likeness.by_text)


def _label_duplicate_clusters(
    docs: DataFrame, candidate_groups: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the cluster ``label`` of each node that is a near duplicate of another node."""
    texts = docs.select(
        document_key().alias("first"), text_or_empty().cast("binary").alias("text")
    )
    members = prefilter_by_bitmap(
        texts, col("first.rank"), candidate_groups.select("first.rank")
    ).dropDuplicates(["first"])
    payload = concat("sketch", "text").alias("payload")
    members = members.join(candidate_groups, "first").select(
        "group", "node", "centrality", payload
    )
    large_group_linker = partial(_link_large_groups, likeness=likeness)
    labels, extra_links = link_similar(
        as_scratch_table(members), likeness.by_text, large_group_linker
    )
    if extra_links is not None:
        labels = find_connected_components(labels.union(extra_links)).toDF(
            "node", "label"
        )
    return labels.selectExpr("explode(array(node, label)) AS node", "label").distinct()


def _compute_cluster_memberships(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each ``doc`` in a multi-row cluster, with its row count (``rows``) and canonical document (``keeper``)."""
    sketch = make_sliced_udf(likeness.sketch, "BINARY")(text_or_empty())
    sketched = docs.select(
        document_key().alias("doc"),
        digest(text_or_empty()).alias("node"),
        sketch.alias("sketch"),
    )
    sketched = as_scratch_table(sketched)
    nodes = sketched.groupBy("node").agg(
        F.min("doc").alias("first"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    nodes = as_scratch_table(nodes)
    labelled = nodes.drop("sketch").join(
        _label_duplicate_clusters(
            docs, _find_candidate_groups(nodes, likeness), likeness
        ),
        "node",
        "left",
    )
    labelled = labelled.filter("label IS NOT NULL OR copies > 1").withColumn(
        "label", coalesce("label", "node")
    )
    labelled = as_scratch_table(labelled)
    canonical_docs = labelled.groupBy("label").agg(
        F.min("first").alias("keeper"), count("*").alias("nodes")
    )
    clustered_nodes = (
        KeySummary(canonical_docs, "label", "nodes")
        .join(labelled, spread_by="node")
        .select("node", "copies", "keeper")
    )
    members = KeySummary(clustered_nodes, "node", "copies").pick(
        sketched.select("doc", "node"), spread_by="doc"
    )
    return members.groupBy("doc", "keeper").agg(count("*").alias("rows"))


def flag_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum id in each connected component of near duplicates, and ``is_duplicate``.

    Every document in a cluster except the first is a duplicate. Each link is verified on the full texts, and the
    threshold is inclusive. Texts too short for a shingle match only texts with the same words, so null, empty
    and blank texts form one cluster. Repeated rows count as one document. Rows without an id sort last, and a
    cluster of only such rows gets an id above 2 ** 62. Empty input returns no rows.
    """

    def build_flags(member: Column) -> Column:
        return struct(
            coalesce(member["keeper"]["rank"], col("class_id")).alias("class_id"),
            coalesce(member["keeper"] != member["doc"], lit(False)).alias(
                "is_duplicate"
            ),
        )

    members = materialize_and_clean_up(
        docs.sparkSession, partial(_compute_cluster_memberships, docs, likeness)
    )
    return left_join_fields(
        docs.withColumn("class_id", document_rank()),
        document_key(),
        members,
        build_flags,
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`flag_near_duplicates`, even if the canonical document is repeated."""
    is_repeated_canonical = (col("doc") == col("keeper")) & (col("rows") > 1)
    members = materialize_and_clean_up(
        docs.sparkSession, partial(_compute_cluster_memberships, docs, likeness)
    )
    duplicates = members.filter((col("doc") != col("keeper")) | is_repeated_canonical)
    duplicates, metrics = run_with_metrics(
        as_scratch_table, duplicates, repeated=count_if(is_repeated_canonical)
    )
    key_column = unused_column_name(docs)
    join_condition = document_key() == col(key_column)
    unique_docs = docs.join(
        duplicates.select(col("doc").alias(key_column)), join_condition, "anti"
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_docs = docs.join(
        duplicates.filter(is_repeated_canonical).select(col("doc").alias(key_column)),
        join_condition,
        "semi",
    )
    keyed_rows = repeated_docs.select(
        document_key().alias("doc"), struct("*").alias("row")
    )
    return unique_docs.union(
        keyed_rows.groupBy("doc")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
