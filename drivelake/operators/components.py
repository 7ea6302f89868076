"""Find connected components of occupied grid cells by merging tiles hierarchically.

Edges within a small tile are resolved in one task. Each subsequent level uses tiles sixteen times as
wide and processes only the edges that cross tile borders at the previous level. The number of levels
is bounded by the grid width, regardless of how long a chain of cells is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr

from drivelake.session import checkpointed

_FIRST_TILE_BITS = 10
_BITS_PER_LEVEL = 4


def _merge_labels(links: pa.Table) -> pa.Table:
    """Map each label in ``links`` to the smallest label in its connected component."""
    labels, endpoints = np.unique(
        [links["label"].to_numpy(), links["other_label"].to_numpy()],
        return_inverse=True,
    )
    root = np.arange(len(labels))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"label": labels, "merged": labels[root]})


def label_touching_cells(cells: DataFrame, width: int) -> DataFrame:
    """Add ``label``, the smallest ``cell`` in each cell's component, using 8-connectivity (sides and corners).

    ``cell`` must be unique and equal ``row * width + column``, both zero-based. The grid wraps around
    horizontally: its last column is adjacent to its first.
    """
    labelled = checkpointed(cells.withColumn("label", col("cell")))
    differing_bits = f"((cell div {width}) ^ (other div {width})) | ((cell % {width}) ^ (other % {width}))"
    extra_levels = f"ceil(greatest(length(bin({differing_bits})) - {_FIRST_TILE_BITS}, 0) / {_BITS_PER_LEVEL})"
    links = checkpointed(
        labelled.selectExpr(
            "cell", "inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (down, east)"
        )
        .selectExpr(
            "cell",
            f"(cell div {width} + down) * {width} + pmod(cell + east, {width}) AS other",
        )
        .join(labelled.selectExpr("cell AS other"), "other", "semi")
        .withColumn(
            "bits",
            expr(f"int({_FIRST_TILE_BITS} + {_BITS_PER_LEVEL} * {extra_levels})"),
        )
    )
    for bits in sorted(links.agg(collect_set("bits")).first()[0]):
        tile_exprs = [
            f"shiftright(cell div {width}, bits) AS tile_row",
            f"shiftright(cell % {width}, bits) AS tile_column",
        ]
        label_mapping = (
            links.filter(col("bits") == bits)
            .join(labelled.select("cell", "label"), "cell")
            .join(labelled.selectExpr("cell AS other", "label AS other_label"), "other")
            .selectExpr(*tile_exprs, "label", "other_label")
            .groupBy("tile_row", "tile_column")
            .applyInArrow(_merge_labels, "label BIGINT, merged BIGINT")
        )
        relabelled = labelled.join(label_mapping, "label", "left").withColumn(
            "label", coalesce("merged", "label")
        )
        labelled = checkpointed(relabelled.drop("merged"))
    return labelled
