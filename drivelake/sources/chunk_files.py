"""Read and write folders with one small Parquet file per chunk, ``chunk_N.parquet``, each with its own schema.

Spark's Parquet reader applies one schema to all files, so it cannot distinguish a missing column from an all-null
one, and it does not report which files were unreadable. Tasks therefore read the raw bytes and parse each file.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, regexp_extract

from drivelake.session import as_scratch_table, run_with_metrics
from drivelake.sources.files import Folder, list_files, write_files
from drivelake.sources.tagged_files import tagged_path, with_tags

_TAG_TYPES = {"file_id": "bigint", "vehicle_id": "string"}
_CHUNK_NAME_PATTERN = r"^chunk_([0-9]{1,9})\.parquet\z"
_SIGNAL_MEAN_PATTERN = re.compile(r"can_(.+)_mean", re.DOTALL)

_FIX_TYPE = pa.struct(
    [
        ("ts", pa.timestamp("us")),
        *((name, pa.float64()) for name in ("lat", "lon", "speed", "heading")),
    ]
)
_PARSED_FILE_SCHEMA = (
    "source STRING, columns ARRAY<STRING>, signal_means ARRAY<STRUCT<signal: STRING, mean: DOUBLE>>, "
    "fixes ARRAY<STRUCT<ts: TIMESTAMP_NTZ, lat: DOUBLE, lon: DOUBLE, speed: DOUBLE, heading: DOUBLE>>"
)


def unpack_chunk_files(files_df: DataFrame, folder: str) -> None:
    """Write each row of a chunk file table to ``folder`` as a tagged file."""
    write_files(files_df, folder, tagged_path(files_df.sparkSession, list(_TAG_TYPES)))


def _parse_file(
    content: pa.Buffer,
) -> tuple[list[str] | None, list[tuple], pa.StructArray]:
    """Return a file's column names (None if unreadable), the signal means from its first row, and its GPS fixes."""
    try:
        table = pyarrow.parquet.ParquetFile(pa.BufferReader(content)).read(
            use_threads=False
        )
        columns = table.column_names
        fix_arrays = [
            (
                table[field.name].cast(field.type, safe=False).combine_chunks()
                if field.name in columns
                else pa.nulls(table.num_rows, field.type)
            )
            for field in _FIX_TYPE
        ]
        signal_matches = filter(
            None, map(_SIGNAL_MEAN_PATTERN.fullmatch, columns if table.num_rows else [])
        )
        means = [
            (match[1], table[match[0]][0].cast(pa.float64()).as_py())
            for match in signal_matches
        ]
        return (
            columns,
            sorted(means),
            pa.StructArray.from_arrays(fix_arrays, fields=list(_FIX_TYPE)),
        )
    except (pa.ArrowException, OSError, KeyError, ValueError):
        return None, [], pa.array([], _FIX_TYPE)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns, means, fixes = zip(
            *(_parse_file(content.as_buffer()) for content in batch["content"])
        )
        offsets = np.cumsum([0, *map(len, fixes)], dtype=np.int32)
        yield pa.record_batch(
            {
                "source": batch["source"],
                "columns": pa.array(columns, pa.list_(pa.string())),
                "signal_means": pa.array(
                    means,
                    pa.list_(pa.struct({"signal": pa.string(), "mean": pa.float64()})),
                ),
                "fixes": pa.ListArray.from_arrays(offsets, pa.concat_arrays(fixes)),
            }
        )


def read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder`` with its tags, ``chunk_id``, ``columns``, ``signal_means``, ``fixes``.

    ``reason`` is null for a valid file, and otherwise ``stray_name``, ``unreadable`` or ``no_rows``.
    """
    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    parsed_df = raw_df.selectExpr(
        "_metadata.file_path AS source", "content"
    ).mapInArrow(_parse_files, _PARSED_FILE_SCHEMA)
    parsed_df, metrics = run_with_metrics(as_scratch_table, parsed_df, files=count("*"))
    if metrics["files"] < Folder(spark, folder).size()[0]:
        # Spark's file scans skip zero-byte files, so add them from a listing.
        empty_files_df = list_files(spark, folder).filter("size = 0").select("source")
        parsed_df = parsed_df.unionByName(
            as_scratch_table(empty_files_df), allowMissingColumns=True
        )
    reason_sql = """CASE WHEN chunk_id IS NULL THEN 'stray_name' WHEN columns IS NULL THEN 'unreadable'
                     WHEN size(fixes) = 0 THEN 'no_rows' END"""
    return (
        with_tags(parsed_df, **_TAG_TYPES)
        .withColumn(
            "chunk_id",
            regexp_extract("file_name", _CHUNK_NAME_PATTERN, 1).try_cast("int"),
        )
        .withColumn("reason", expr(reason_sql))
    )
