"""Readers for a dataset: a folder with one Parquet file or folder, ``<name>.parquet``, per table."""

from pyspark.sql import DataFrame, SparkSession

from drivelake.schemas import SCHEMAS
from drivelake.sources.files import Folder
from drivelake.sources.layout import read_with_sized_splits


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_storing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for loading into a store, keeping the rows per task bounded regardless of table size."""
    return read_with_sized_splits(
        spark, lambda session: read_table(session, data_dir, name)
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table that not every fleet has, returning None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if Folder(spark, data_dir).has(f"{name}.parquet")
        else None
    )


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the GPS log and the CAN log."""
    return read_table(spark, data_dir, "gps_log"), read_table(
        spark, data_dir, "can_log"
    )
