"""Spark session helpers and the shared folder where jobs store intermediate results."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_METRICS_TIMEOUT_S = 60
_MAX_CONCURRENT_ACTIONS = 8
_SMALL_SPLIT_BYTES = 16 << 20

# These settings only affect performance: every job produces the same result in any session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same query plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A log row compresses to two or three bytes, so even a small file or shuffle can keep many cores busy.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
_CLUSTER_DEFAULTS = {
    # Use RocksDB because the streaming state for a whole fleet does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_PARALLELISM_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Keyed by thread ID. A plain dict, because code shipped to executors may reference it and must be picklable.
_scratch_folders_by_thread: dict[int, list[str]] = {}


def is_local(spark: SparkSession) -> bool:
    """Return True if all tasks run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def _get_missing_defaults(spark: SparkSession) -> dict[str, Any]:
    """Return the telemetry tuning defaults that are not already set in this session."""
    cores = spark.sparkContext.defaultParallelism
    defaults = _DEFAULTS | (
        dict.fromkeys(_LOCAL_PARALLELISM_SETTINGS, cores)
        if is_local(spark)
        else _CLUSTER_DEFAULTS
    )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for telemetry. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("drivelake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _get_missing_defaults(spark).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults of :func:`create_session` to an externally created session."""
    missing_defaults = _get_missing_defaults(spark)
    for name, value in missing_defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_defaults:
            spark.conf.unset(name)


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and catalog but isolated temporary views."""
    clone = spark.newSession()
    inherited_conf = clone.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            clone.conf.set(name, value)
    return clone


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with smaller input splits, for reading log rows that are sorted within each task.

    A default-sized split holds tens of millions of log rows.
    """
    clone = clone_session(spark)
    clone.conf.set("spark.sql.files.maxPartitionBytes", _SMALL_SPLIT_BYTES)
    return clone


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless the session is local."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="drivelake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    nulls = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def _get_tracked_folders() -> list[str]:
    """Return the list that tracks this thread's scratch folders, or a throwaway list if tracking is off."""
    return _scratch_folders_by_thread.get(threading.get_ident(), [])


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    checkpoint_df = rows.checkpoint()
    _get_tracked_folders().append(
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpoint_df


def as_scratch_table(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    This suits large results better than :func:`checkpointed` and gives Spark size statistics.
    The result is bound to the ``reader`` session, which defaults to the session of ``rows``.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    _get_tracked_folders().append(folder)
    rows.write.parquet(folder)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder)


@contextmanager
def recording_scratch_tables(made: list[str]) -> Iterator[None]:
    """Append to ``made`` the path of each scratch table and checkpoint that this thread creates.

    This includes those created by actions the thread starts with :func:`run_concurrently`.
    """
    thread_id = threading.get_ident()
    previous, _scratch_folders_by_thread[thread_id] = (
        _scratch_folders_by_thread.get(thread_id),
        made,
    )
    try:
        yield
    finally:
        if previous is None:
            del _scratch_folders_by_thread[thread_id]
        else:
            _scratch_folders_by_thread[thread_id] = previous


def run_with_metrics[T](
    action: Callable[[DataFrame], T], rows: DataFrame, /, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run an action on ``rows`` and collect the named aggregate metrics in the same pass."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation, observed = Observation(), {}
    result = action(rows.observe(observation, *aggregates))
    # Metrics arrive on Spark's listener bus, which drops events when overloaded, so wait with a timeout.
    waiter = threading.Thread(
        target=lambda: observed.update(observation.get), daemon=True
    )
    waiter.start()
    waiter.join(_METRICS_TIMEOUT_S)
    return result, observed or rows.select(*aggregates).first().asDict()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    tracked_folders = _get_tracked_folders()

    def run_action(action: Callable[[], T]) -> T:
        with recording_scratch_tables(tracked_folders):
            return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
