"""Helpers for comparing results and building small test inputs."""

import contextlib
import io
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from drivelake.schemas import SCHEMAS
from drivelake.sources.table import Table

START = datetime(2024, 1, 1)
START_SEC = 1_704_067_200


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def fix(
    second, vehicle="car", lat=35.0, lon=139.0, speed=30.0, heading=90.0, loaded=None
) -> tuple:
    return (
        at(second),
        vehicle,
        lat,
        lon,
        speed,
        heading,
        at(second if loaded is None else loaded),
    )


def reading(second, signal="speed", value=1.0, vehicle="car", loaded=None) -> tuple:
    return (
        at(second),
        vehicle,
        signal,
        value,
        at(second if loaded is None else loaded),
    )


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    def value_key(value, decimals: int) -> tuple:
        if value is None:
            return (2, 0)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, round(value, decimals))
        return (0, str(value)) if isinstance(value, list) else (0, value)

    return [value_key(value, decimals) for decimals in (5, 15) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.values()), list(right.values()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({actual.num_rows} and {expected.num_rows} rows)"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def unit_vectors(
    table: pa.Table, key_column: str, vector_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and L2-normalized vectors of rows with a finite, non-zero, 384-dimensional vector."""
    rows = [
        (k, np.array(v, float))
        for k, v in zip(table[key_column].to_pylist(), table[vector_column].to_pylist())
        if v and len(v) == 384
    ]
    keys, vectors = zip(
        *(
            (k, v / np.linalg.norm(v))
            for k, v in rows
            if np.isfinite(v).all() and v.any()
        )
    )
    return np.array(keys), np.array(vectors)


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_folder(folder: Path, files: dict[str, str | bytes]) -> str:
    """Write ``files``, a mapping of relative path to content, verbatim under ``folder``."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextlib.contextmanager
def only_readable(folder: str, is_needed: Callable[[str], bool]):
    """Temporarily corrupt the Parquet files in ``folder`` that don't match ``is_needed``, so reading them fails."""
    backups = {
        file: file.read_bytes()
        for file in Path(folder).rglob("*.parquet")
        if not is_needed(str(file))
    }
    assert backups
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)


def count_listed_files(spark: SparkSession) -> int:
    """Return the cumulative number of files discovered by Spark's file listings."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the whole application."""


@contextlib.contextmanager
def crashing_before_publish(table_name: str):
    """Make the table's next write crash after writing its data files but before committing them."""
    publish = Table.publish

    def failing_publish(table, base, schema, folders, notes):
        if table.path.endswith(f"store/{table_name}") and set(folders) - set(
            base.folders
        ):
            raise SimulatedCrash(table_name)
        publish(table, base, schema, folders, notes)

    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=table_name
    )
    with mock.patch.object(Table, "publish", failing_publish), expect_crash:
        yield
