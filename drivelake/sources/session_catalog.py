"""Register partitioned tables as external tables in Spark's session catalog, which prunes partitions before listing.

The catalog can be the default in-memory one or a metastore. Each partition folder is registered once, on first read.
Partitions are never dropped, so a query keeps seeing the rows that were live when it was created.
"""

import hashlib
import threading
from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drivelake.sources.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Register a new catalog table after this many versions so that superseded partitions do not accumulate.
VERSIONS_PER_ENTRY = 1000

_PARTITIONS_PER_STATEMENT = 2000
_REGISTRATION_LOCK = threading.Lock()


def partition_path_sql(columns: Sequence[str]) -> str:
    """Return SQL for a row's partition path. Values must be dates, numbers or strings that need no escaping."""
    parts = (
        f"'{name}=' || coalesce(string({name}), '{NULL_PARTITION}')" for name in columns
    )
    return f"concat_ws({', '.join([repr('/'), *parts])})"


def in_list_sql(value: str, names: Collection[str]) -> str:
    """Return a SQL ``IN`` predicate over folder names. For long lists this is much faster than ``isin``."""
    return f"{value} IN ({', '.join(map(repr, sorted(names)))})" if names else "false"


def _partition_spec(folder: str) -> str:
    return "PARTITION ({}')".format(folder.replace("=", "='").replace("/", "', "))


def scan_partitions(
    spark: SparkSession,
    path: str,
    version: int,
    schema: StructType,
    columns: Sequence[str],
    folders: Collection[str],
) -> DataFrame:
    """Read the given partition folders under ``path``. The first of the partition ``columns`` is the write ID."""
    location = Folder(spark, path).path()
    digest = hashlib.sha256(f"{location} {schema.json()}".encode()).hexdigest()[:24]
    table, stale_table = (
        f"default.drivelake_{digest}_{version // VERSIONS_PER_ENTRY + offset}"
        for offset in (2, 0)
    )
    with _REGISTRATION_LOCK:
        if spark.catalog.tableExists(table):
            registered = {
                folder for (folder,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
            }
        else:
            registered, ddl = (
                set(),
                f"({schema.toDDL()}) USING parquet PARTITIONED BY ({', '.join(columns)})",
            )
            spark.sql(
                f"CREATE EXTERNAL TABLE IF NOT EXISTS {table} {ddl} LOCATION :at",
                {"at": location},
            )
            if spark.catalog.tableExists(stale_table):
                spark.sql(f"DROP TABLE {stale_table}")
        for batch in batched(
            sorted(set(folders) - registered), _PARTITIONS_PER_STATEMENT
        ):
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_spec, batch))}"
            )
    live_writes = {folder.partition("/")[0] for folder in folders}
    superseded = [
        folder
        for folder in registered.difference(folders)
        if folder.partition("/")[0] in live_writes
    ]
    write_filter = in_list_sql(
        columns[0], [write.partition("=")[2] for write in live_writes]
    )
    return spark.table(table).filter(
        f"{write_filter} AND NOT {in_list_sql(partition_path_sql(columns), superseded)}"
    )
