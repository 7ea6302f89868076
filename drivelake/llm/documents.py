"""Helpers for building document keys and joining per-document results back to the input rows."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

_FALLBACK_RANK_START = 1 << 62


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_rank() -> Column:
    """Return a document's sort key: its id or, if that is null, a text hash that sorts after all ordinary ids."""
    fallback_rank = (
        shiftrightunsigned(xxhash64(text_or_empty()), 2) + _FALLBACK_RANK_START
    )
    return coalesce(col("doc_id").cast("long"), fallback_rank)


def document_key() -> Column:
    """Return a composite key that sorts by rank and distinguishes different texts with the same id."""
    return struct(
        document_rank().alias("rank"), F.hash(text_or_empty()).alias("version")
    )


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of a text. Accidental collisions are negligible at any corpus size."""
    return unhex(md5(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(**columns: Column) -> Column:
    """Select columns through a generator, so the optimizer cannot inline them into a downstream join or loop."""
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_name = unused_column_name(df)
    struct_df = df.withColumn(temp_name, fields)
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def left_join_fields(
    df: DataFrame,
    join_key: Column,
    results_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results_df`` on ``join_key`` and add the fields of the struct ``build_fields(result)`` as columns.

    The first column of ``results_df`` is its unique key. ``result`` is the matching row as a struct, or null if
    there is no match. The key is computed before the join, so the text is not shuffled unless the caller selects it.
    """
    key_name = unused_column_name(df)
    result_name = f"{unused_column_name(df)}finding"
    struct_df = results_df.select(
        col(results_df.columns[0]).alias(key_name), struct("*").alias(result_name)
    )
    joined_df = df.withColumn(key_name, join_key).join(struct_df, key_name, "left")
    return with_struct_fields(joined_df, build_fields(col(result_name))).drop(
        key_name, result_name
    )
