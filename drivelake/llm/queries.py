"""Predefined corpus jobs. Each takes ``(spark, data_dir)``, reads full tables and returns a DataFrame."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    when,
)

from drivelake.llm.bpe import Vocabulary
from drivelake.llm.chat import format_conversations, extract_masked_texts, parse_turns
from drivelake.llm.decontamination import find_contamination
from drivelake.llm.documents import once
from drivelake.llm.line_dedup import dedup_lines
from drivelake.llm.near_dedup import flag_near_duplicates
from drivelake.llm.prefix_trie import (
    PrefixTrie,
    build_prefix_trie,
    compute_ending_digests,
)
from drivelake.llm.quality_model import fit_quality_models, grade_documents
from drivelake.llm.quality_rules import apply_quality_rules
from drivelake.llm.reply_trees import turns_to_reply_chain
from drivelake.llm.spelling import group_spellings, extract_word_occurrences
from drivelake.llm.substring_dedup import dedup_substrings
from drivelake.llm.tables import read_table
from drivelake.llm.tokenization import decode_documents, encode_documents
from drivelake.llm.vector_search import VectorIndex, to_fixed_point

# Grades derived from the ``quality`` and ``toxic`` flags of the ``labels`` table.
JUNK, TOXIC, GOOD = range(3)
RATING_SCALES = ("grade", "civility")

RANK_FILE = "byte_bpe_50k.tiktoken"


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Derive each document's ``grade``: junk, well-formed but toxic, or good. It is null if a required flag is null.

    A middle grade covers a bounded score range, which cannot fit both a text with one insult and a text with
    a hundred. ``civility`` therefore rates toxicity separately: toxic if flagged, otherwise good.
    """
    well_formed_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, GOOD)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, well_formed_grade)
    civility = when(col("toxic") == 1, TOXIC).otherwise(GOOD)
    return labels.select("doc_id", grade.alias("grade"), civility.alias("civility"))


def grade_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labeled documents, grade all documents, and mark those likely to be good as ``kept``."""
    return grade_documents(
        docs,
        fit_quality_models(docs, ratings_from_labels(labels), RATING_SCALES),
        min_grade=GOOD,
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.read(Path(directory, RANK_FILE))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it is within the limits for its language and source."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of two."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_exact_lines", "n_near_lines")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being good, and whether it is kept."""
    graded = grade_from_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_default_vocabulary()
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long substrings that occur earlier in the corpus, and report the removed spans."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_spans", "removed_bytes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return flag_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of the turns and of the text the loss mask selects."""
    (messages, texts), formatted = turns_to_reply_chain(turns), col("formatted")
    parsed = once(
        turns=parse_turns(formatted),
        loss=concat_ws("", extract_masked_texts(formatted, col("loss_spans"))),
    )
    return (
        format_conversations(messages, texts=texts)
        .select(
            "conv_id", length(formatted).cast("long").alias("formatted_chars"), parsed
        )
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            r"sha2(concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n')), 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end at that node."""
    node_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    endings_digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(
        compute_ending_digests(trie.endings), ["conv_id", "depth"], "left"
    ).select(*node_cols, endings_digest)


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the bytes saved by caching it."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word in the corpus to a much more frequent word one edit away, if one exists."""
    return group_spellings(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, top_k: int = 5
) -> DataFrame:
    """Find the ``top_k`` inner-product neighbors of every ``every``-th embedding, with components quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", to_fixed_point(col("embedding"))
    )
    queries = vectors.filter(col("vec_id") % every == 0).selectExpr(
        "vec_id AS query_id", "vector"
    )
    return VectorIndex.build(vectors).search(queries, top_k, skip_own_id=True)
