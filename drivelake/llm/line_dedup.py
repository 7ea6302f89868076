"""Exact and near-duplicate line removal, using only built-in DataFrame functions.

Near-duplicate candidates come from a segment-partition join (see :mod:`drivelake.llm.segments` for the blocking
keys) and are verified with a banded bit-parallel edit distance.

Only digests and keys are shuffled for every line. A line's text is fetched once, and only if the line
shares a key with a different line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from drivelake.llm.documents import (
    digest,
    document_key,
    let,
    once,
    text_or_empty,
    left_join_fields,
)
from drivelake.llm.edit_distance import MAX_LIMIT, edit_distance
from drivelake.llm.joins import KeySummary, prefilter_by_bitmap
from drivelake.llm.segments import (
    build_blocking_entries,
    segment_keys,
    with_length_classes,
)
from drivelake.session import as_scratch_table
from drivelake.sources.scratch import materialize_and_clean_up

# Lines indexed under the same key are hash-partitioned into tiles of about this many lines.
TILE_LINES = 64
_FIRST_ROUND_TILES = range(4)
_ROUND_GROWTH_FACTOR = 8


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _extract_line_occurrences(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each non-blank line's location (``place``), ``digest`` and blocking ``keys``, own segments first."""
    lines = (
        docs.select(once(doc=document_key(), lines=_split_lines()))
        .select("doc", posexplode("lines").alias("line_no", "line"))
        .filter((F.ascii("line") > ord(" ")) | col("line").rlike(r"\S"))
    )
    return with_length_classes(lines, max_edits).select(
        struct("doc.rank", "doc.version", "line_no").alias("place"),
        digest(col("line")).alias("digest"),
        when(col("length") >= min_chars, segment_keys(max_edits)).alias("keys"),
    )


def _document_key_from_location(location_col: str) -> Column:
    return struct(f"{location_col}.rank", f"{location_col}.version").alias("doc")


def _find_colliding_entries(occurrences: DataFrame, max_edits: int) -> DataFrame:
    """Return the index and probe entries of keys shared by different lines, deduplicated per distinct line."""
    entries = occurrences.select("digest", posexplode("keys").alias("number", "key"))
    entries = entries.select(
        "key", "digest", (col("number") <= max_edits).alias("indexed")
    )
    line_hash = xxhash64("digest")
    key_stats = entries.groupBy("key").agg(
        count("*").alias("entries"),
        ((F.min(line_hash) != F.max(line_hash)) & F.max("indexed")).alias("contested"),
    )
    colliding_keys = KeySummary(
        key_stats.filter("contested").drop("contested"), "key", "entries"
    )
    distinct_entries = prefilter_by_bitmap(
        entries, col("key"), colliding_keys.table.select("key")
    ).distinct()
    return as_scratch_table(
        colliding_keys.join(distinct_entries, spread_by="digest").drop("entries")
    )


def _with_line_text(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text at each row's ``place``."""
    locations_by_doc = locations.groupBy(_document_key_from_location("place")).agg(
        collect_list(struct("digest", "place")).alias("wanted")
    )
    texts = docs.select(document_key().alias("doc"), "text")

    def fetch_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda row: row.withField("line", get(lines, row["place"]["line_no"])),
        )

    candidate_docs = prefilter_by_bitmap(
        texts, col("doc.rank"), locations.select("place.rank")
    ).dropDuplicates(["doc"])
    return candidate_docs.join(locations_by_doc, "doc").select(
        inline(let(_split_lines(), fetch_lines))
    )


def _compute_char_profiles(texts: DataFrame) -> DataFrame:
    """Compute each line's length and character parity signatures, used to prune candidate pairs.

    One edit flips at most two bits of ``parity`` and four bits of ``pair_parity``.
    """
    profiles = (
        texts.select("digest", once(letters=split("line", "")))
        .select("digest", "letters", posexplode("letters").alias("at", "letter"))
        .selectExpr(
            "digest", "ascii(letter) AS code", "ascii(get(letters, at - 1)) AS previous"
        )
        .groupBy("digest")
        .agg(
            count("*").alias("length"),
            expr("bit_xor(shiftleft(1L, code % 61))").alias("parity"),
            expr("bit_xor(shiftleft(1L, hash(previous, code) & 63))").alias(
                "pair_parity"
            ),
        )
    )
    return profiles.join(texts.select("digest", "place"), "digest")


def _assign_tiles(entries: DataFrame, profiles: DataFrame) -> tuple[DataFrame, int]:
    """Join materialized entries to their profiles and add the number of ``tiles`` for each key's indexed lines.

    Also returns the maximum tile count across keys.
    """
    key_sizes = entries.groupBy("key").agg(
        count("*").alias("entries"),
        ceil(count_if("indexed") / TILE_LINES).alias("tiles"),
    )
    colliding_keys = KeySummary(
        key_sizes.filter("entries > 1 AND tiles > 0"),
        "key",
        "entries",
        tiles=F.max("tiles"),
    )
    index = (
        colliding_keys.join(entries, spread_by="digest")
        .drop("entries")
        .join(profiles, "digest")
    )
    return as_scratch_table(index), colliding_keys.measured["tiles"] or 0


def _matches(
    probes: DataFrame, index: DataFrame, tiles: range, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the digests of probe lines within ``max_edits`` of an earlier line in the given tiles of their keys."""
    index_side = index.withColumn("tile", pmod(xxhash64("digest"), "tiles"))
    index_side = index_side.filter(
        col("indexed") & col("tile").between(tiles.start, tiles.stop - 1)
    )
    tile_ids = sequence(
        lit(tiles.start).cast("long"), least("tiles", lit(tiles.stop)) - 1
    )
    probe_side = probes.filter(col("tiles") > tiles.start).withColumn(
        "tile", explode(tile_ids)
    )
    is_candidate_pair = expr(
        f"""this.key = other.key AND this.tile = other.tile AND other.place < this.place
        AND abs(this.length - other.length) <= {max_edits}
        AND bit_count(this.parity ^ other.parity) <= {2 * max_edits}
        AND bit_count(this.pair_parity ^ other.pair_parity) <= {4 * max_edits}"""
    )
    return (
        probe_side.alias("this")
        .join(index_side.alias("other"), is_candidate_pair)
        .selectExpr("this.digest", "other.digest AS earlier")
        .distinct()
        .join(texts.selectExpr("digest AS earlier", "line AS earlier_line"), "earlier")
        .join(texts.select("digest", "line"), "digest")
        .filter(edit_distance(col("line"), col("earlier_line"), max_edits) <= max_edits)
        .select("digest")
        .distinct()
    )


def _find_near_duplicate_lines(
    docs: DataFrame, occurrences: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the digests of distinct lines within ``max_edits`` of an earlier, different line.

    Every line first probes a few tiles of its keys. That covers most keys completely and resolves nearly every
    line in a cluster of similar lines. Lines under hot keys are then re-blocked with finer keys, which only
    unmatched lines probe. Keys that cannot be split are probed in rounds of increasing size until all their tiles
    are covered.
    """
    entries = _find_colliding_entries(occurrences, max_edits)
    candidate_digests = entries.select("digest")
    candidate_lines = prefilter_by_bitmap(lines, col("digest"), candidate_digests).join(
        candidate_digests, "digest", "semi"
    )
    texts = as_scratch_table(
        _with_line_text(
            docs,
            as_scratch_table(candidate_lines.selectExpr("digest", "first AS place")),
        )
    )
    index, max_tiles = _assign_tiles(entries, _compute_char_profiles(texts))
    duplicates = as_scratch_table(
        _matches(index, index, _FIRST_ROUND_TILES, texts, max_edits)
    )
    if max_tiles <= _FIRST_ROUND_TILES.stop:
        return duplicates
    hot_key_profiles = as_scratch_table(
        index.filter(col("tiles") > _FIRST_ROUND_TILES.stop)
        .drop("key", "indexed", "tiles")
        .distinct()
    )
    hot_key_lines = texts.join(hot_key_profiles, "digest", "semi").join(
        duplicates.withColumn("settled", lit(True)), "digest", "left"
    )
    hot_key_lines = as_scratch_table(
        hot_key_lines.selectExpr("digest", "line", "settled IS NULL AS probing")
    )
    refined_entries = as_scratch_table(
        build_blocking_entries(
            hot_key_lines, max_edits, TILE_LINES * len(_FIRST_ROUND_TILES)
        )
    )
    (index, max_tiles), round_tiles = (
        _assign_tiles(refined_entries, hot_key_profiles),
        _FIRST_ROUND_TILES,
    )
    while round_tiles.start < max_tiles:
        new_duplicates = _matches(
            index.join(duplicates, "digest", "anti"),
            index,
            round_tiles,
            texts,
            max_edits,
        )
        duplicates = duplicates.union(as_scratch_table(new_duplicates))
        round_tiles = range(round_tiles.stop, round_tiles.stop * _ROUND_GROWTH_FACTOR)
    return duplicates


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Return the ``place`` of each line that :func:`dedup_lines` removes, and whether it is an ``exact`` duplicate."""
    if not 0 <= max_edits <= min(MAX_LIMIT, min_chars - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_LIMIT} and less than min_chars"
        )
    occurrences = as_scratch_table(
        _extract_line_occurrences(docs, max_edits, min_chars)
    )
    lines = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    lines = as_scratch_table(lines)
    near_digests = _find_near_duplicate_lines(docs, occurrences, lines, max_edits)
    near_duplicates = prefilter_by_bitmap(lines, col("digest"), near_digests).join(
        near_digests, "digest", "semi"
    )
    repeated_occurrences = KeySummary(
        lines.filter("copies > 1"), "digest", "copies"
    ).pick(occurrences.drop("keys"), "place")
    exact_duplicates = repeated_occurrences.filter("place != first").selectExpr(
        "place", "true AS exact"
    )
    return exact_duplicates.union(
        near_duplicates.selectExpr("first AS place", "false AS exact")
    )


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Remove each line that equals, or is within ``max_edits`` edits of, an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by document, then position. An earlier line counts even if it is
    itself removed. Fuzzy matching applies only between lines of at least ``min_chars`` code points, since two
    edits can turn any short line into another. Blank lines are formatting and are always kept.

    Replaces ``text`` and adds the removal counts ``n_exact_lines`` and ``n_near_lines``. Null and empty texts
    are unchanged, and a document with every line removed becomes the empty string. Duplicate rows are not
    deduplicated against each other; rows without an id are ordered last. Empty input gives an empty result.
    """

    def find_lines_to_remove() -> DataFrame:
        by_document = find_duplicate_lines(docs, max_edits, min_chars).groupBy(
            _document_key_from_location("place")
        )
        return by_document.agg(
            collect_set(when(col("exact"), col("place.line_no"))).alias("exact"),
            collect_set(when(~col("exact"), col("place.line_no"))).alias("near"),
        )

    def apply_removals(removed: Column) -> Column:
        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1),
                concat(removed["exact"], removed["near"]),
            )
            return concat_ws(
                "\n", transform(retained_line_nos, lambda line_no: lines[line_no])
            )

        return struct(
            when(removed["exact"].isNull(), col("text"))
            .otherwise(let(_split_lines(), rebuild_text))
            .alias("text"),
            coalesce(array_size(removed["exact"]), lit(0))
            .cast("long")
            .alias("n_exact_lines"),
            coalesce(array_size(removed["near"]), lit(0))
            .cast("long")
            .alias("n_near_lines"),
        )

    # Most crawled documents lose a line, so the texts must be shuffled; a shuffle hash join avoids sorting them.
    removals_df = materialize_and_clean_up(
        docs.sparkSession, find_lines_to_remove
    ).hint("shuffle_hash")
    return left_join_fields(docs, document_key(), removals_df, apply_removals)
