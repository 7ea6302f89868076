"""Shared streaming utilities: file-based input feeds and exactly-once micro-batch writes to tables."""

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from drivelake.session import create_empty_df, tuned, with_small_splits
from drivelake.sources.files import Folder
from drivelake.sources.scratch import releasing_scratch
from drivelake.sources.store import Store
from drivelake.sources.table import Table

Trigger = Mapping[str, object]

# Pass {"processingTime": "5 minutes"} instead to keep a job running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})
MAX_BATCH_BYTES = 64 << 30

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_DELIVERY_GLOB = "[0-9]" * 10 + "-*"
_QUERY_START_LOCK = threading.Lock()


def create_file_reader(
    spark: SparkSession, max_batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that caps batch size and, unlike Spark's default, does not skip files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


@dataclass(frozen=True)
class Feed:
    """An input folder of Parquet files with a declared schema. ``only`` restricts it to the named deliveries."""

    spark: SparkSession
    folder: str
    schema: str
    only: Sequence[str] | None = None

    def stream(self, in_order: bool = False) -> DataFrame:
        """Return the feed's rows as a streaming DataFrame.

        A large delivery is split across batches by file, which reorders its rows. A watermark would treat
        some of them as late, so watermarked jobs set ``in_order`` to read each delivery in a single batch.
        """
        Folder(self.spark, self.folder).create()
        reader = create_file_reader(self.spark, None if in_order else MAX_BATCH_BYTES)
        return reader.schema(self.schema).parquet(
            self._path(), recursiveFileLookup=True
        )

    def files(self) -> DataFrame:
        """Return a stream with the ``path`` of each new file, to pass to :meth:`read`.

        A batch from :meth:`stream` is fully decoded on every use. Reading its files directly allows column pruning.
        """
        Folder(self.spark, self.folder).create()
        files_df = create_file_reader(self.spark).load(
            self._path(), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return files_df.select("path")

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths from :meth:`files` as a static DataFrame."""
        if not paths:
            return create_empty_df(self.spark, StructType.fromDDL(self.schema))
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        return (
            with_small_splits(self.spark)
            .read.schema(self.schema)
            .parquet(*escaped_paths)
        )

    def _path(self) -> str:
        return (
            self.folder
            if self.only is None
            else f"{self.folder}/{{{','.join(self.only) or '_none'}}}"
        )

    def prepare(self, rows: DataFrame) -> Callable[[], None]:
        """Stage rows in a folder hidden from streams and return a callback that publishes them atomically."""
        delivery_id = uuid.uuid4().hex
        folder = Folder(self.spark, self.folder)
        rows.write.parquet(f"{self.folder}/_{delivery_id}")

        def publish() -> None:
            last_delivery = folder.last_name(_DELIVERY_GLOB) or "0"
            folder.publish(
                f"_{delivery_id}",
                f"{int(last_delivery.partition('-')[0]) + 1:010d}-{delivery_id}",
            )

        return publish

    def deliver(self, rows: DataFrame) -> None:
        """Atomically add rows to the feed as one delivery."""
        self.prepare(rows)()

    def next_batch(self, after: str) -> tuple[list[str], bool]:
        """Return the deliveries following ``after`` that fit in one batch, and whether more are pending.

        The first pending delivery is included regardless of size. Files not written by :meth:`deliver`
        have no known order, so if any exist, everything in the folder is returned as one batch.
        """
        folder = Folder(self.spark, self.folder)
        selected = []
        batch_bytes = 0
        deliveries = folder.names(_DELIVERY_GLOB)
        visible_names = folder.names("[!_.]*")
        if deliveries != visible_names:
            return visible_names, False
        for name in (name for name in deliveries if name > after):
            batch_bytes += Folder(self.spark, f"{self.folder}/{name}").size()[1]
            if selected and batch_bytes > MAX_BATCH_BYTES:
                return selected, True
            selected.append(name)
        return selected, False


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a job, with idempotent table writes.

    Spark replays the last batch after a failure. Each table commits the batch ID atomically with its
    data, so every write takes effect exactly once, however many tables the batch writes to.
    """

    job: str
    number: int
    rows: DataFrame

    @property
    def note(self) -> dict[str, int]:
        """The commit metadata that marks this batch as applied to a table."""
        return {f"batch_of_{self.job}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.note(f"batch_of_{self.job}", -1) < self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(rows, **self.note)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        if self.is_new_to(table):
            table.upsert(rows, keys, removed, **self.note)

    def replace(self, table: Table, rows: DataFrame) -> None:
        if self.is_new_to(table):
            table.replace(rows, **self.note)


def start(
    store: Store,
    job: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, then releases that batch's scratch data."""
    # A stateful stream's session has adaptive query execution disabled; the union rebinds its rows to our session.
    empty_df = create_empty_df(store.spark, stream_df.schema)

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with releasing_scratch(store.spark):
            process_batch(MicroBatch(job, batch_id, empty_df.union(rows)))

    writer = (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{job}")
        .outputMode(mode)
        .trigger(**trigger)
    )
    # A query captures the session config at startup, and its first run permanently fixes the state store layout.
    with _QUERY_START_LOCK, tuned(store.spark):
        return writer.start()


def start_stateful(
    store: Store,
    table_name: str,
    stream_df: DataFrame,
    trigger: Trigger,
    keys: Sequence[str] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StreamingQuery:
    """Write a stateful stream to a table after applying ``finish``. Upsert on ``keys`` if given, otherwise append."""
    table = store[table_name]
    table.declare(finish(create_empty_df(store.spark, stream_df.schema)).schema)

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            # Evaluate the replayed batch anyway, since Spark's state store only advances when it is computed.
            batch.rows.write.format("noop").mode("append").save()
        elif keys:
            batch.upsert(table, finish(batch.rows), keys)
        else:
            batch.append(table.unshuffled(), finish(batch.rows))

    return start(
        store,
        table_name,
        stream_df,
        write_batch,
        trigger,
        "update" if keys else "append",
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def process_backlog(
    store: Store,
    job: str,
    feeds: Sequence[Feed],
    start_job: Callable[..., list[StreamingQuery]],
) -> None:
    """Process the backlog of ordered feeds in batches of whole deliveries, leaving the last batch for the main run.

    ``start_job`` must start the job on the given feeds with a trigger that stops once it has caught up.
    """
    progress_table = store[f"_streams/{job}_backlog"]
    while True:
        offsets = progress_table.note("deliveries", [""] * len(feeds))
        batches, has_more = zip(*map(Feed.next_batch, feeds, offsets))
        if not any(has_more):
            return
        await_queries(
            start_job(
                *(replace(feed, only=names) for feed, names in zip(feeds, batches))
            )
        )
        progress_table.annotate(
            deliveries=[
                max([offset, *names]) for offset, names in zip(offsets, batches)
            ]
        )
