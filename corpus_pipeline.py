"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. All but the
last preserve the input schema. The dataset's ``labels`` table trains the classifier, and its
``benchmark`` table holds the evaluation data that must not leak into the corpus. Nulls, duplicate rows
and empty tables follow the rules of :mod:`drivelake.llm`. Extra columns pass through unchanged, except
that the last stage overwrites ``token_ids`` and ``n_tokens``.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from drivelake.llm.decontamination import find_contamination
from drivelake.llm.line_dedup import dedup_lines
from drivelake.llm.near_dedup import drop_near_duplicates
from drivelake.llm.queries import load_default_vocabulary, grade_from_labels
from drivelake.llm.tables import read_table
from drivelake.llm.tokenization import encode_documents
from drivelake.session import create_session
from drivelake.sources.scratch import materialize_and_clean_up


def _run_isolated_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a step with the input columns packed into a ``row`` struct, so the columns it adds cannot overwrite them."""
    return step(docs.select("doc_id", "text", struct("*").alias("row"))).select("row.*")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as junk or toxic, including null and empty texts. Keep all if there are no labels."""
    labels = read_table(spark, data_dir, "labels")
    return _run_isolated_step(
        docs, lambda df: grade_from_labels(df, labels).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents that become blank as a result, and recompute ``n_chars``."""

    def dedup_step(df: DataFrame) -> DataFrame:
        # Clear the text inside the struct first so the join does not shuffle it twice.
        deduped = dedup_lines(
            df.withColumn("row", col("row").withField("text", lit("")))
        )
        row = col("row").withField("text", col("text"))
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
            )
        return deduped.filter(
            r"n_exact_lines + n_near_lines = 0 OR text RLIKE r'\S'"
        ).select(row.alias("row"))

    return _run_isolated_step(docs, dedup_step)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain a shorter benchmark item in full."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return _run_isolated_step(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and ``n_tokens``."""
    return encode_documents(docs, load_default_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a dataset's ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    The directory therefore holds at most two copies of the corpus, and only the final output remains.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.output_dir)
