"""Join keys for an edit-distance join (Pass-Join; Li, Deng, Wang and Feng, VLDB 2011), with hot key splitting.

Each line is split into ``max_edits + 1`` segments, so any line within that edit distance contains at least one of
them unchanged and at nearly the same position. Segments are indexed by length class and segment number, and each
line probes the index with the few substrings that could match a segment.

Lines generated from one template share the segments of its fixed text, which creates hot keys. Two lines stay
within the edit distance after removing an unchanged segment or a common prefix or suffix. The remainders under
a hot key can therefore go through the same join recursively, until their variable text separates them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, posexplode, reverse

from drivelake.llm.edit_distance import common_prefix_length
from drivelake.llm.joins import KeySummary
from drivelake.session import as_scratch_table

_WIDTH_BITS = 4


def _segment_width(length: str, max_edits: int) -> Column:
    """Return the segment width, which identifies a length class. It is rounded so similar lengths usually share one."""
    raw_width = f"greatest(({length}) div {max_edits + 1}, 0)"
    dropped_bits = f"greatest(int(log2({raw_width})) - {_WIDTH_BITS - 1}, 0)"
    return expr(
        f"int(shiftleft(shiftright({raw_width}, {dropped_bits}), {dropped_bits}))"
    )


def with_length_classes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add each ``line``'s ``length``, class ``width``, and the ``narrower`` and ``wider`` classes within ``max_edits``."""
    lengths = {
        "width": "length",
        "narrower": f"length - {max_edits}",
        "wider": f"length + {max_edits}",
    }
    classes = {
        name: _segment_width(length, max_edits) for name, length in lengths.items()
    }
    return lines.withColumn("length", F.length("line")).withColumns(classes)


def _length_class_keys_sql(
    width: str, max_edits: int, shift_modes: tuple[bool, ...], template: str
) -> str:
    """Build the SQL for a line's substring keys in one length class: unshifted, shifted or both, per ``shift_modes``.

    The first half of the segments is positioned from the start of the line and the rest from the end; leftover
    characters belong to the middle segment but are not part of its key. There is always an unchanged segment
    with no more edits than segments on either side of it, which bounds the shifts.
    """
    keys = []
    for segment_index in range(max_edits + 1):
        segments_after = max_edits - segment_index
        base_offset = (
            f"{segment_index} * {width}"
            if segment_index <= segments_after
            else f"length - {segments_after + 1} * {width}"
        )
        for shift in range(
            -min(segment_index, segments_after), min(segment_index, segments_after) + 1
        ):
            if (shift != 0) in shift_modes:
                key = f"xxhash64({width}, {segment_index}, substring(line, {base_offset} + {shift + 1}, {width}))"
                keys.append(
                    template.format(
                        key=key, start=f"{base_offset} + {shift}", width=width
                    )
                )
    return f"array({', '.join(keys)})"


def segment_keys(max_edits: int, template: str = "{key}") -> Column:
    """Return the keys for a row of :func:`with_length_classes`: ``max_edits + 1`` segment keys, then the probe keys.

    ``template`` is the SQL for one array element, and may also use the ``{start}`` and ``{width}`` of the substring.
    """
    key_arrays = [
        _length_class_keys_sql("width", max_edits, (shifted,), template)
        for shifted in (False, True)
    ]
    for adjacent_width in ("narrower", "wider"):
        key_arrays.append(
            f"IF({adjacent_width} = width, array(), {_length_class_keys_sql(adjacent_width, max_edits, (False, True), template)})"
        )
    return expr(f"concat({', '.join(key_arrays)})")


def _build_segment_entries(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Explode remainders into keys scoped to their parent key (``crowd``), removing each key's substring from ``line``."""
    segments = segment_keys(
        max_edits, "struct({key} AS key, {start} AS start, {width} AS width)"
    )
    return (
        with_length_classes(remainders, max_edits)
        .select("*", posexplode(segments).alias("number", "cut"))
        .withColumn("indexed", col("indexed") & (col("number") <= max_edits))
        .filter(
            "(indexed OR probing) AND cut.start >= 0 AND cut.start + cut.width <= length"
        )
        .selectExpr(
            "xxhash64(crowd, cut.key) AS key",
            "digest",
            "indexed",
            "probing",
            "concat(left(line, cut.start), substr(line, cut.start + cut.width + 1)) AS line",
            "cut.width > 0 AS shortened",
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all lines under each key, and return the key as the parent key ``crowd``."""
    lines_by_key = entries.withColumn("turned", reverse("line")).groupBy("key")
    min_max_cols = [
        expr(f"{agg}({column}) AS {agg}_{column}")
        for column in ("line", "turned")
        for agg in ("min", "max")
    ]
    affixes = (
        lines_by_key.agg(
            count("*").alias("members"),
            F.min(F.length("line")).alias("shortest"),
            *min_max_cols,
        )
        .withColumn("head", common_prefix_length(col("min_line"), col("max_line")))
        .withColumn("tail", common_prefix_length(col("min_turned"), col("max_turned")))
        .selectExpr("key", "members", "head", "least(tail, shortest - head) AS tail")
    )
    return (
        KeySummary(affixes, "key", "members")
        .join(entries, spread_by="digest")
        .groupBy(
            expr("key AS crowd"),
            "digest",
            expr("substr(line, head + 1, length(line) - head - tail) AS line"),
        )
        .agg(F.max("indexed").alias("indexed"), F.max("probing").alias("probing"))
    )


def build_blocking_entries(
    lines: DataFrame, max_edits: int, pairs_per_entry: int
) -> DataFrame:
    """Build blocking entries (``key``, ``digest``, ``indexed``) from rows of ``digest``, ``line`` and ``probing``.

    A probing line shares a key with an indexed entry of every line within ``max_edits`` edits. Each key yields
    at most ``pairs_per_entry`` candidate pairs per entry, unless its indexed lines have been reduced to
    ``max_edits`` characters or fewer and cannot be split further.
    """
    remainders = lines.selectExpr(
        "0L AS crowd", "digest", "line", "true AS indexed", "probing"
    )
    final_entries = []
    is_hot_key = col("shortened") & (col("pairs") > col("entries") * pairs_per_entry)
    while True:
        entries = _build_segment_entries(remainders, max_edits)
        key_stats = entries.groupBy("key").agg(
            count("*").alias("entries"),
            (count_if("indexed").cast("double") * count_if("probing")).alias("pairs"),
            F.max("shortened").alias("shortened"),
        )
        matched_keys = key_stats.filter("entries > 1 AND pairs > 0").select(
            "key", "entries", is_hot_key.alias("crowded")
        )
        matched_keys = KeySummary(
            matched_keys, "key", "entries", crowds=count_if("crowded")
        )
        final_entries.append(
            matched_keys.pick(entries, spread_by="digest")
            .filter("NOT crowded")
            .select("key", "digest", "indexed")
        )
        if not matched_keys.measured["crowds"]:
            return reduce(DataFrame.union, final_entries)
        hot_entries = KeySummary(
            matched_keys.table.filter("crowded"), "key", "entries"
        ).pick(entries, spread_by="digest")
        hot_entries = as_scratch_table(
            hot_entries.select("key", "digest", "line", "indexed", "probing")
        )
        remainders = as_scratch_table(_strip_common_affixes(hot_entries))
