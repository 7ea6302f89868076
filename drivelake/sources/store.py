"""The store: a folder of tables shared by the jobs in this package."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from drivelake.chunks import dataset
from drivelake.schemas import LOG_COLUMNS, SCHEMAS
from drivelake.session import new_scratch_path
from drivelake.sources.files import Folder
from drivelake.sources.layout import Layout, by_date, ranged
from drivelake.sources.log_table import LogTable
from drivelake.sources.table import CompanionTable, Table

# Incrementally updated tables use several vehicle buckets even in local mode.
_mutable_layout = partial(by_date, buckets=(4, 64))

# On high-volume dates a file covers at most four hours, so time filters can skip files within a partition.
_FOUR_HOUR_BUCKET = "unix_timestamp(ts) div 14400"
_DATE_FROM_EPOCH_SECOND = "date_from_unix_date(int(floor(sec / 86400)))"
_LOG_LAYOUT = by_date(
    "ts",
    "vehicle_id",
    "ts",
    together=(_FOUR_HOUR_BUCKET, "vehicle_id", "ts"),
    spread=ranged,
)
# Range partitioning needs extra passes over the data, which is too expensive when the rows must be recomputed.
_DERIVED_LOG_LAYOUT = by_date("ts", "vehicle_id", "ts", together=(_FOUR_HOUR_BUCKET,))
_VECTOR_LAYOUT = _mutable_layout(
    "start_ts",
    "vehicle_id",
    "chunk_id",
    column="start_month",
    period="trunc({}, 'month')",
)

# Tables not listed here are written without repartitioning or sorting.
LAYOUTS = {
    "can_log": _LOG_LAYOUT,
    "gps_log": _LOG_LAYOUT,
    "can_log_compacted": _DERIVED_LOG_LAYOUT,
    "gps_log_clean": _DERIVED_LOG_LAYOUT,
    "decoded_log": _DERIVED_LOG_LAYOUT,
    "obd_log": _DERIVED_LOG_LAYOUT,
    "brake_positions": _DERIVED_LOG_LAYOUT,
    "merged_timeseries": by_date(_DATE_FROM_EPOCH_SECOND, "vehicle_id", "sec"),
    "can_seconds": by_date(_DATE_FROM_EPOCH_SECOND, "vehicle_id", "sec"),
    "chunks/rows": dataset.ROWS_LAYOUT,
    "chunks/summaries": dataset.SUMMARIES_LAYOUT,
    "chunk_features": _mutable_layout("start_ts", "vehicle_id", "start_ts"),
    "chunk_descriptions": Layout({"shard INT": "shard"}),
    "chunk_embeddings": _VECTOR_LAYOUT,
    "chunk_embeddings_reencoded": _VECTOR_LAYOUT,
    "cell_index": Layout({"level INT": "level"}, together=("cell",), order=("cell",)),
    "cell_index_chunks": Layout(together=("shiftright(entry, 48)",), order=("entry",)),
    "minute_signal_stats": _mutable_layout(
        "minute_start", "vehicle_id", "minute_start"
    ),
    "sessions": _mutable_layout("start_ts", "vehicle_id", "start_ts"),
}

# Maps each companion table to the parent table whose snapshot pointer it shares.
PARENT_TABLES = {"chunks/rows": "chunks/summaries"}

DECLARED_TABLES = {
    "can_log": SCHEMAS["can_log"],
    "gps_log": SCHEMAS["gps_log"],
    "chunk_embeddings": SCHEMAS["chunk_vectors"],
}


def to_sql_name(name: str) -> str:
    """Convert a table name to its SQL identifier."""
    return name.replace("/", "_")


class Store:
    """The tables under ``root``. ``store[name]`` returns a table, whether or not it exists yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._is_attached: Callable[[str], bool] = lambda name: False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Return a new, empty store in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def __getitem__(self, name: str) -> Table:
        table_args = (
            self.spark,
            f"{self.root}/{name}",
            LAYOUTS.get(name, Layout()),
            partial(self._update_views, name),
        )
        if name in PARENT_TABLES:
            return CompanionTable(*table_args, leader=self[PARENT_TABLES[name]])
        return (
            LogTable(*table_args, name=name)
            if name in LOG_COLUMNS
            else Table(*table_args)
        )

    def attach(self, table_filter: Callable[[str], bool] = lambda name: True) -> None:
        """Register the tables as temporary views for ``spark.table`` and ``spark.sql``, named by :func:`to_sql_name`.

        Each view contains exactly the live rows and is refreshed on changes made through this object. Call this again
        after another process writes. ``<name>_partitioned`` also exposes the partition columns, such as ``log_date``,
        and filtering on them prunes partitions before listing. Raises ``LookupError`` if the folder has no tables.
        """
        if not (names := self.table_names()):
            raise LookupError(f"There is no store at {self.root}")
        self._is_attached = lambda name: not name.startswith("_") and table_filter(name)
        for name in set(names) - set(PARENT_TABLES):
            self._update_views(name)

    def _update_views(self, changed_table: str) -> None:
        for name in (
            changed_table,
            *(
                name
                for name, parent in PARENT_TABLES.items()
                if parent == changed_table
            ),
        ):
            if self._is_attached(name) and (table := self[name]).exists():
                df, partition_cols = table.scan().drop("write"), table.layout.derived
                if name in DECLARED_TABLES:
                    declared_cols = StructType.fromDDL(DECLARED_TABLES[name]).names
                    df = df.select(
                        *(column for column in declared_cols if column in df.columns),
                        *partition_cols,
                    )
                df.drop(*partition_cols).createOrReplaceTempView(to_sql_name(name))
                if partition_cols:
                    df.createOrReplaceTempView(f"{to_sql_name(name)}_partitioned")

    def table_names(self, prefix: str = "") -> list[str]:
        """Return the names of all tables that have been written."""
        names = []
        for child in Folder(self.spark, f"{self.root}/{prefix}").names("[!_.]*"):
            is_table = Folder(self.spark, f"{self.root}/{prefix}{child}").names(
                "{_versions,write=*}"
            )
            names += (
                [f"{prefix}{child}"]
                if is_table
                else self.table_names(f"{prefix}{child}/")
            )
        return names

    def log(self, name: str) -> LogTable:
        """Return one of the two log tables. The name is validated because it may be user input."""
        if name not in LOG_COLUMNS:
            raise ValueError(
                f"Unknown log {name!r}: choose one of {', '.join(LOG_COLUMNS)}"
            )
        return self[name]

    def read_logs(self) -> tuple[DataFrame, DataFrame]:
        """Read the stored GPS log and CAN log."""
        return self["gps_log"].read(), self["can_log"].read()

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table that stores rejected input along with a ``reason``."""
        return self[f"quarantine/{name}"]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        table = self[name]
        table.replace(df)
        return table.read()

    def declare(self) -> None:
        """Create the two log tables and the vector table if they do not exist. Existing tables are unchanged."""
        for name, schema in DECLARED_TABLES.items():
            self[name].declare(schema)

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and current ``row_count`` of each declared table."""
        count_dfs = [
            self[name]
            .read()
            .select(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name in DECLARED_TABLES
        ]
        return reduce(DataFrame.union, count_dfs)
