"""Detect benchmark passages in training documents by winnowing, using only built-in DataFrame functions.

Documents and benchmark items are hashed as word n-grams, and the minimum hash in each sliding window is
kept as a fingerprint (Schleimer, Wilkerson and Aiken, SIGMOD 2003). A window spans exactly the minimum
passage length, so both sides select the same n-gram within any shared passage: there are no false negatives.
Each fingerprint match is then verified by extending it word by word in both directions, which eliminates
false positives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    to_json,
)

from drivelake.llm.documents import (
    ascii_lower,
    document_key,
    once,
    text_or_empty,
    left_join_fields,
)
from drivelake.operators.lookup import Lookup
from drivelake.session import as_scratch_table

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\x80-\x{10FFFF}]+"


def _words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _winnow_fingerprints(
    words_df: DataFrame, ngram_size: int, window_size: int, max_words: int
) -> DataFrame:
    """Winnow ``words`` and return each selected n-gram's ``fingerprint``, ``position`` and context words.

    The rightmost minimum hash is selected from each window of ``window_size`` n-grams. ``ahead`` holds up to
    ``max_words`` words starting at the n-gram. ``behind`` holds up to ``max_words - ngram_size`` preceding
    words, in reverse order.
    """
    passthrough_columns = [name for name in words_df.columns if name != "words"]
    ngram_hash = f"xxhash64({', '.join(f'words[at + {offset}]' for offset in range(ngram_size))})"
    window_hashes = [f"grams[start + {offset}]" for offset in range(window_size)]
    min_hash = (
        f"least({', '.join(window_hashes)})" if window_size > 1 else window_hashes[0]
    )
    offset_cases = " ".join(
        f"WHEN {window_hashes[offset]} THEN {offset}"
        for offset in reversed(range(window_size))
    )
    n_preceding = f"least(position, {max_words - ngram_size})"
    ngram_hashes = (
        f"transform(sequence(0, size(words) - {ngram_size}), at -> {ngram_hash})"
    )
    return (
        words_df.withColumn(
            "grams",
            expr(
                f"IF(size(words) >= {ngram_size + window_size - 1}, {ngram_hashes}, NULL)"
            ),
        )
        .withColumn(
            "start", explode(expr(f"sequence(0, array_size(grams) - {window_size})"))
        )
        .withColumn("fingerprint", expr(min_hash))
        # Skip duplicates: the selection changes only when the old minimum leaves the window or a new one enters.
        .filter(
            f"start = 0 OR {window_hashes[-1]} = fingerprint OR get(grams, start - 1) < fingerprint"
        )
        .withColumn("position", expr(f"start + CASE fingerprint {offset_cases} END"))
        .selectExpr(
            *passthrough_columns,
            "fingerprint",
            "position",
            f"reverse(slice(words, position + 1 - {n_preceding}, {n_preceding})) AS behind",
            f"slice(words, position + 1, {max_words}) AS ahead",
        )
    )


def _count_matching_words(side: str) -> Column:
    """Count consecutive words that match between the document and the item on one side of a shared fingerprint."""
    matches = (
        f"zip_with({side}, split(item_{side}, ' '), (mine, theirs) -> mine <=> theirs)"
    )
    return expr(f"int(array_position(array_append({matches}, false), false) - 1)")


def _find_shared_passages(
    words_df: DataFrame,
    items_df: DataFrame,
    ngram_size: int,
    min_words: int,
    max_words: int,
) -> DataFrame:
    """Find word ranges that documents share with items requiring a match of ``min_words`` to ``max_words`` words."""
    window_size = min_words - ngram_size + 1
    # Group items by fingerprint and context, so each distinct context is compared with a document only once.
    contexts_df = (
        _winnow_fingerprints(items_df, ngram_size, window_size, max_words)
        .groupBy(
            "fingerprint",
            "needed",
            array_join("behind", " ").alias("item_behind"),
            array_join("ahead", " ").alias("item_ahead"),
        )
        .agg(to_json(array_sort(collect_set("item_id"))).alias("items"))
    )
    return (
        Lookup(contexts_df, ["fingerprint"])
        .join(_winnow_fingerprints(words_df, ngram_size, window_size, max_words))
        .select(
            "doc",
            "items",
            "needed",
            once(
                start=col("position") - _count_matching_words("behind"),
                stop=col("position") + _count_matching_words("ahead"),
            ),
        )
        .filter("stop - start >= needed")
        .drop("needed")
    )


def _aggregate_hits_per_document(passages_df: DataFrame) -> DataFrame:
    return (
        passages_df.groupBy("doc")
        .agg(
            collect_set(struct("start", "stop")).alias("ranges"),
            collect_set("items").alias("items"),
        )
        .selectExpr(
            "doc",
            "sort_array(array_distinct(flatten(transform(ranges, r -> sequence(r.start, r.stop - 1))))) AS hit",
            "sort_array(array_distinct(flatten(transform(items, ids -> from_json(ids, 'ARRAY<STRING>'))))) AS items",
        )
        .selectExpr(
            "doc",
            "items",
            "size(hit) AS n_hit",
            """zip_with(
                filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1),
                filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1),
                (first, last) -> named_struct('start', first, 'stop', last + 1)) AS spans""",
        )
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    passage_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Flag the words that each document shares with ``benchmark_df`` (``item_id``, ``text``).

    A word is a hit if it is part of a sequence of ``passage_words`` words that also occurs in an item, or of a
    sequence that matches a shorter item in full. Matching ignores punctuation and ASCII case. The n-gram size
    ``gram_words`` only affects performance.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word indices, ``stop`` exclusive), ``item_ids`` (as sorted
    strings) and ``contaminated``. Null and empty texts have no words, so they never match. Duplicate items
    count once, and a null item id is reported as the empty string. Each document is evaluated on its own text,
    regardless of its id. An empty benchmark produces no hits, and empty input produces no rows.
    """
    if not 1 <= gram_words <= passage_words:
        raise ValueError("gram_words must be from 1 to passage_words")
    items_df = (
        benchmark_df.select(
            coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), _words()
        )
        .withColumn("needed", least(F.size("words"), lit(passage_words)))
        .filter("needed > 0")
    )
    # Items shorter than gram_words use their own length as the n-gram size, giving at most gram_words groups.
    ngram_size = least("needed", lit(gram_words))
    size_groups = items_df.groupBy(ngram_size).agg(F.min("needed")).collect() or [
        (gram_words, passage_words)
    ]
    words_df = docs_df.select(document_key().alias("doc"), _words())
    passage_dfs = [
        _find_shared_passages(
            words_df,
            items_df.filter(ngram_size == size),
            size,
            min_words,
            passage_words,
        )
        for size, min_words in size_groups
    ]
    hits_df = as_scratch_table(
        _aggregate_hits_per_document(reduce(DataFrame.unionByName, passage_dfs))
    )

    def build_result_fields(hits: Column) -> Column:
        return struct(
            coalesce(hits["n_hit"], lit(0)).cast("long").alias("n_hit"),
            coalesce(hits["spans"], array()).alias("hit_spans"),
            coalesce(hits["items"], array()).alias("item_ids"),
            hits["n_hit"].isNotNull().alias("contaminated"),
        )

    counted_df = docs_df.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    )
    return left_join_fields(counted_df, document_key(), hits_df, build_result_fields)
