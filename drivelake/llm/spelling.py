"""Group spelling variants: rare words at edit distance 1 from a much more frequent word. Uses no Python UDFs.

Candidate pairs are generated with asymmetric q-chunks. The shorter word of a pair contributes two disjoint *chunks*
of half its length, and the other its positional q-grams of that length. A single edit leaves one chunk intact and
shifts it by at most one position, so joining chunks to q-grams finds every pair. Candidates are then verified.

A chunk shared by many words produces a skewed join key. In that case the chunk is removed from those words, and the
remainders, which are still one edit apart, go through the same join. This bounds the number of words per key
without losing any pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from drivelake.llm.documents import ascii_lower, let, text_or_empty
from drivelake.llm.graph import find_connected_components
from drivelake.llm.joins import KeySummary
from drivelake.session import as_scratch_table

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6

# A join key with more chunks and q-grams than this is treated as skewed.
MAX_KEY_ROWS = 64

_JOIN_SIDE_COLUMNS = ("word", "n", "gives_chunks", "key", "rest", "chunked_length")


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A-Z. Null texts are skipped."""
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{LETTER}{{{max(min_length, 1)},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def _pieces(join_sides: DataFrame) -> DataFrame:
    """Explode each join side into chunks or q-grams, hashing each into ``key`` and removing it from ``rest``.

    A q-gram matches the chunk that starts at the same position, or one earlier if the q-gram's word is longer.
    Q-grams at other positions can never match, so they are filtered out before the shuffle.
    """
    indexed = join_sides.selectExpr(
        "*", "int(chunked_length div 2) AS q", "explode(array(0, 1)) AS chunk"
    )
    chunks = indexed.filter("gives_chunks").withColumn("position", expr("chunk * q"))
    qgrams = (
        indexed.filter("NOT gives_chunks")
        .withColumn("extra", expr("length(rest) - chunked_length"))
        .withColumn(
            "position", expr("explode(sequence(0, chunked_length + extra - q))")
        )
        .filter("position - chunk * q BETWEEN 0 AND extra")
        .drop("extra")
    )
    updated_columns = {
        "key": expr("xxhash64(key, chunk, substr(rest, position + 1, q))"),
        "rest": expr("left(rest, position) || substr(rest, position + q + 1)"),
        "chunked_length": expr("chunked_length - q"),
    }
    return chunks.union(qgrams).withColumns(updated_columns).select(*_JOIN_SIDE_COLUMNS)


def _find_shared_substrings(words: DataFrame) -> DataFrame:
    """Return the chunks and q-grams that have a match, splitting skewed keys until at most one letter remains."""
    sides_expr = (
        "stack(3, true, length(word), false, length(word), false, length(word) - 1)"
    )
    join_sides = words.selectExpr(
        "word", "n", "word AS rest", f"{sides_expr} AS (gives_chunks, chunked_length)"
    )
    join_sides = join_sides.withColumn("key", xxhash64("chunked_length"))
    results = []
    while True:
        substrings = as_scratch_table(_pieces(join_sides))
        skew_expr = f"count(*) > {MAX_KEY_ROWS} AND max(chunked_length) > 1 AS crowded"
        key_stats = substrings.groupBy("key").agg(
            *map(expr, ("count(*) AS rows", "any(gives_chunks) AS chunked", skew_expr))
        )
        # A chunk always matches a q-gram of its own word, so a shared key needs more than two rows.
        shared_keys = KeySummary(
            key_stats.filter("chunked AND rows > 2"),
            "key",
            "rows",
            crowded=count_if("crowded"),
        )
        matched = shared_keys.join(substrings, spread_by="word")
        results.append(
            matched.filter("NOT crowded").select("word", "n", "gives_chunks", "key")
        )
        if not shared_keys.measured["crowded"]:
            return as_scratch_table(reduce(DataFrame.union, results))
        join_sides = matched.filter("crowded").select(*_JOIN_SIDE_COLUMNS).distinct()


def _is_one_edit_apart(shorter: Column, longer: Column) -> Column:
    """Check that the suffixes after the first mismatch are equal. Unlike ``levenshtein``, this runs in linear time."""
    mismatch = array_position(
        zip_with(split(shorter, ""), split(longer, ""), equal_null), False
    ).cast("int")
    is_substitution = (length(shorter) == length(longer)).cast("int")
    return let(
        mismatch,
        lambda pos: (pos > 0)
        & (substr(shorter, pos + is_substitution) == substr(longer, pos + 1)),
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    The input must contain distinct, non-empty words with their counts ``n``.
    """
    substrings = _find_shared_substrings(words)
    qgrams = substrings.filter("NOT gives_chunks").selectExpr(
        "key", "word AS other", "n AS other_n"
    )
    return (
        substrings.filter("gives_chunks")
        .join(qgrams, "key")
        .filter("length(word) < length(other) OR word < other")
        .filter(_is_one_edit_apart(col("word"), col("other")))
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    min_ratio: int = 5,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's row count, including duplicates, and ``n_near`` is the number of words that differ from it by
    one inserted, deleted or substituted code point. The most frequent of these neighbours, with ties broken by sort
    order, becomes its ``form`` if that neighbour's count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise
    both are null. ``root`` is the word reached by following ``form`` transitively.

    Null and empty words and other columns are ignored. Word length is unbounded. Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"A form must be commoner than its variants, so min_ratio cannot be {min_ratio}"
        )
    counts = (
        occurrences.filter(length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = as_scratch_table(counts.filter(col("n") >= min_count))
    neighbours = (
        find_one_edit_pairs(words)
        .selectExpr(
            "stack(2, word, -other_n, other, other, -n, word) AS (word, rarity, neighbour)"
        )
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(rarity, neighbour AS word)) AS best"),
        )
    )
    best_form = when(-col("best.rarity") >= col("n") * min_ratio, col("best"))
    forms = as_scratch_table(
        words.join(neighbours, "word", "left").withColumn("best", best_form)
    )

    # A form is always more frequent than its variants, so each component's root is its most frequent word.
    roots = find_connected_components(
        forms.filter("best IS NOT NULL").selectExpr(
            "struct(-n AS rarity, word) AS own", "best"
        )
    )
    return forms.join(
        roots.selectExpr("node.word", "root.word AS root"), "word", "left"
    ).selectExpr(
        "word",
        "best.word AS form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "-best.rarity AS form_n",
    )
