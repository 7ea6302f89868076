"""Helpers for reading corpus tables and building small literal configuration tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"ARRAY<{struct_type.simpleString()}>"))
    )
