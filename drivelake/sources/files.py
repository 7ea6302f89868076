"""Folder and file operations on any file system accessible to the cluster."""

import io
import json
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, count_if, expr, isnull, lit

from drivelake.session import as_scratch_table, run_with_metrics

MAX_SUBFOLDERS_PER_TASK = 64


class Folder:
    """A folder on a Hadoop file system. Its methods never overwrite existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, without fetching file names."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current process."""
        self._system.delete(self._path, True)

    def uri(self) -> str:
        """Return the fully qualified URI, resolving a bare path against the cluster's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def path(self) -> str:
        """Return :meth:`uri` without percent-encoding, which is the form Spark expects."""
        return self._system.makeQualified(self._path).toString()

    def _matches(self, pattern: str) -> list:
        return self._system.globStatus(self._new_path(self._path, pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name that matches a glob pattern, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subfolder to its final name, which must not exist yet."""
        temp_path = self._new_path(self._path, temp_name)
        final_path = self._new_path(self._path, name)
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"{final_path.toString()} was written by someone else"
            )

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._system.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)


def _arrow_uri(folder: Folder) -> str:
    return re.sub("^s3a:", "s3:", folder.uri())


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of the non-hidden files under a folder, including empty ones.

    The columns are ``source`` (URI), ``inner`` (relative path) and ``size``.

    Listing runs on the executors, so no file names pass through the driver. Each task lists its assigned folders and
    a limited number of the subfolders it discovers; the rest are repartitioned for the next round. This parallelizes
    a directory tree of any shape, while a small tree needs only one task.
    """
    target = Folder(spark, folder)
    uri = _arrow_uri(target)
    base_uri = target.uri().replace(":///", ":/", 1)
    max_subfolders = MAX_SUBFOLDERS_PER_TASK
    schema = pa.schema(
        {"source": pa.string(), "inner": pa.string(), "size": pa.int64()}
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        queue = [
            subfolder for batch in batches for subfolder in batch["inner"].to_pylist()
        ]
        for subfolder in islice(queue, limit := len(queue) + max_subfolders):
            files = []
            for entry in fs.get_file_info(pyarrow.fs.FileSelector(root + subfolder)):
                if entry.base_name.startswith(("_", ".")):
                    continue
                rel_path = f"{subfolder}/{entry.base_name}"
                if entry.is_file:
                    files.append(
                        {
                            "source": base_uri + quote(rel_path, "/="),
                            "inner": rel_path,
                            "size": entry.size,
                        }
                    )
                elif entry.type == pyarrow.fs.FileType.Directory:
                    queue.append(rel_path)
            yield pa.RecordBatch.from_pylist(files, schema)
        yield pa.RecordBatch.from_pylist(
            [{"inner": subfolder} for subfolder in queue[limit:]], schema
        )

    pending_df = spark.sql("SELECT '' AS inner")
    manifest_dfs = []
    while True:
        entries_df = pending_df.mapInArrow(
            list_entries, "source STRING, inner STRING, size BIGINT"
        )
        entries_df, metrics = run_with_metrics(
            as_scratch_table, entries_df, unopened=count_if(isnull("size"))
        )
        manifest_dfs.append(entries_df.dropna())
        if not metrics["unopened"]:
            return reduce(DataFrame.union, manifest_dfs)
        pending_df = entries_df.filter("size IS NULL").repartition(
            spark.sparkContext.defaultParallelism
        )


def read_lines(splits_df: DataFrame, folder: str) -> DataFrame:
    """Read byte-range splits of the files in a manifest, returning ``source``, ``start`` and ``content``.

    A split contains the complete lines that begin in the byte range [``start``, ``stop``), so splits that
    cover a file return each of its lines exactly once.
    """
    uri = _arrow_uri(Folder(splits_df.sparkSession, folder))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for split in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(fs.open_input_file(root + split["inner"])) as file:
                if split["start"]:
                    file.seek(split["start"] - 1)
                    file.readline()
                content = file.read(max(split["stop"] - file.tell(), 0))
                if content and not content.endswith(b"\n"):
                    content += file.readline()
            yield pa.record_batch(
                {
                    "source": [split["source"]],
                    "start": [split["start"]],
                    "content": [content],
                }
            )

    return splits_df.mapInArrow(
        read_splits, "source STRING, start BIGINT, content BINARY"
    )


def write_files(
    df: DataFrame, folder: str, path: Column, content_col: str = "content"
) -> int:
    """Write each row's ``content_col`` (text or binary) to its own file at ``path`` under ``folder``.

    Spark's writers cannot set file names, so tasks write each file directly under a hidden name and then rename it.
    Readers never see a partial file, and task retries are idempotent. Returns the number of files written.
    """
    target = Folder(df.sparkSession, folder)
    target.create()
    uri = _arrow_uri(target)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for rel_path, data in zip(batch["path"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                final_path = f"{root}/{rel_path}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(data.as_buffer())
                fs.create_dir(final_path.rpartition("/")[0])
                fs.move(temp_path, final_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = df.select(
        path.alias("path"), expr(f"coalesce(binary({content_col}), x'') AS content")
    )
    return (
        files_df.mapInArrow(write_batches, "files BIGINT")
        .selectExpr("coalesce(sum(files), 0)")
        .first()[0]
    )


def publish_files(
    df: DataFrame, folder: str, path: Column, content_col: str = "content"
) -> None:
    """Atomically create a new folder of files written by :func:`write_files`.

    Files are written to a hidden staging folder next to the target, which is renamed once complete, so a failed job
    can simply be rerun. ``_SUCCESS`` records the file count, for file systems without atomic directory renames.
    Duplicate paths raise ``ValueError``, since one of the rows would be lost.
    """
    spark = df.sparkSession
    staging_name = f".draft-{uuid.uuid4().hex}"
    parent, _, name = Folder(spark, folder).path().rpartition("/")
    if Folder(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    staging_folder = Folder(spark, f"{parent}/{staging_name}/files")
    try:
        staging_folder.create()
        row_count = write_files(
            df, f"{parent}/{staging_name}", concat(lit("files/"), path), content_col
        )
        if (file_count := staging_folder.size()[0]) != row_count:
            raise ValueError(
                f"{row_count} rows gave only {file_count} files, so some share a name"
            )
        staging_folder.publish_text("_SUCCESS", json.dumps({"files": row_count}))
        Folder(spark, f"{parent}/").publish(f"{staging_name}/files", name)
    finally:
        Folder(spark, f"{parent}/{staging_name}").remove()
