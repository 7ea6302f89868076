"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails midway loses the table.
Here every write goes to a new folder and is committed by a small JSON snapshot that lists the active folders.
Reading, partition pruning and merging are left to Spark. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, expr, lit
from pyspark.sql.types import StructType

from drivelake.operators.lookup import Lookup
from drivelake.session import as_scratch_table, create_empty_df, run_with_metrics
from drivelake.sources.files import Folder
from drivelake.sources.layout import Layout, Shard
from drivelake.sources.session_catalog import (
    in_list_sql,
    partition_path_sql,
    scan_partitions,
)

# Folder name prefix unique to the writes of this process.
SESSION_WRITE_PREFIX = f"write=w{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Snapshot:
    """One table version: its schema, active folders, commit metadata (``notes``) and bucket count."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    buckets: int = 1


class StagedWrite(NamedTuple):
    """The output folders of one write, relative to the table path, with their row count and schema."""

    folders: list[str]
    rows: int
    schema: StructType


class UpsertResult(NamedTuple):
    """The materialized upserted rows (``added``) and the previous contents of the affected partitions (``before``)."""

    added: DataFrame
    before: DataFrame


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Extra keyword arguments to write methods are saved as commit metadata."""

    spark: SparkSession
    path: str
    layout: Layout = field(default_factory=Layout)
    on_change: Callable[[], None] | None = None

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, or version 0 if the table does not exist."""
        versions_dir = Folder(self.spark, f"{self.path}/_versions")
        if latest_file := versions_dir.last_name("[0-9]*.json"):
            return Snapshot(**json.loads(versions_dir.read_text(latest_file)))
        return Snapshot(buckets=self.layout.bucket_count(self.spark))

    def fresh_start(self) -> Snapshot:
        """Return the base snapshot for a full overwrite, which keeps no rows and can change the bucket count."""
        return replace(self.snapshot(), buckets=self.layout.bucket_count(self.spark))

    def exists(self) -> bool:
        """Return True if the table has been declared or written."""
        return self.snapshot().schema is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return the metadata value stored under ``name`` in the current snapshot."""
        return self.snapshot().notes.get(name, default)

    def scan(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, including the partition columns and ``write``. Later commits do not affect the result."""
        snapshot = snapshot or self.snapshot()
        if snapshot.schema is None:
            raise LookupError(f"There is no table at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        if not (snapshot.folders and self.layout.partitions):
            return self._scan_writes(schema, snapshot.folders)
        scan_args = (
            self._with_partitions(schema),
            ["write", *self.layout.columns],
            snapshot.folders,
        )
        return scan_partitions(self.spark, self.path, snapshot.version, *scan_args)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows. Partition filters in ``where`` prune partitions before their files are listed."""
        df = self.scan(snapshot := self.snapshot())
        return (df if where is None else df.filter(where)).select(
            StructType.fromJson(snapshot.schema).names
        )

    def read_shards(self, shards: Collection[Shard]) -> DataFrame:
        """Read the partitions that contain the given days and vehicle buckets."""
        return self.read(self.layout.holding(shards, self.snapshot().buckets))

    def unshuffled(self) -> Self:
        """Return a copy that writes without shuffling or sorting.

        Suited to small, frequent appends. Use :meth:`compact` to merge the resulting files.
        """
        return replace(self, layout=replace(self.layout, order=(), spread=None))

    def declare(self, schema: str | StructType) -> None:
        """Create an empty table if it does not exist."""
        base = self.snapshot()
        if base.schema is None:
            self.publish(
                base,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                [],
                base.notes,
            )

    def annotate(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        base = self.snapshot()
        self._point_to(
            replace(base, version=base.version + 1, notes=base.notes | notes)
        )

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the data, schema and metadata. Return the number of rows written."""
        staged = self.stage(rows, base := self._fresh_start_for(rows))
        self.publish(base, staged.schema, staged.folders, notes)
        return staged.rows

    def _fresh_start_for(self, rows: DataFrame) -> Snapshot:
        return self.fresh_start()

    def reload(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite like :meth:`replace`, but leave the table unchanged if ``rows`` is empty."""
        staged = self.stage(rows, base := self.fresh_start())
        if staged.rows:
            self.publish(base, staged.schema, staged.folders, notes)
        return staged.rows

    def compact(self) -> int:
        """Rewrite the table to merge the small files left by appends. Return the row count."""
        return self.replace(self.read(), **self.snapshot().notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows with schema evolution. Columns missing from the existing or new rows are read as null."""
        schema = _merge_schemas(base := self.snapshot(), rows.schema)
        self.publish(
            base,
            schema,
            base.folders + self.stage(rows, base).folders,
            base.notes | notes,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        **notes: Any,
    ) -> UpsertResult:
        """Delete existing rows whose key appears in ``rows`` or ``removed``, then insert ``rows``.

        Keys are SQL expressions. Only the partitions of ``rows`` and ``removed`` are read and
        rewritten, so when a row moves to another partition, its old version must be in ``removed``.
        """
        schema = _merge_schemas(base := self.snapshot(), rows.schema)
        if not base.folders:
            staged = self.stage(rows, base)
            self.publish(base, schema, staged.folders, base.notes | notes)
            return UpsertResult(
                self.read_staged(staged), create_empty_df(self.spark, schema)
            )
        changes = rows.withColumn("_added", lit(True))
        if removed is not None:
            changes = changes.unionByName(removed, allowMissingColumns=True)
        changes, affected_partitions = self._with_touched(changes, base)
        added_df = changes.filter("_added")
        previous_df = self._exchange(
            changes, affected_partitions, added_df, keys, base, schema, notes
        )
        return UpsertResult(added_df.select(rows.columns), previous_df)

    def replace_groups(
        self, groups_df: DataFrame, rows: DataFrame, keys: Sequence[str], **notes: Any
    ) -> None:
        """Upsert like :meth:`upsert`, given a ``groups_df`` that covers every key and partition of ``rows``.

        This avoids materializing ``rows`` to find their keys and partitions, so they are written only once.
        """
        schema = _merge_schemas(base := self.snapshot(), rows.schema)
        if base.folders:
            self._exchange(
                *self._with_touched(groups_df, base), rows, keys, base, schema, notes
            )
        else:
            self.append(rows, **notes)

    def _with_touched(
        self, changes: DataFrame, base: Snapshot
    ) -> tuple[DataFrame, set[str]]:
        """Materialize ``changes`` as a scratch table and return it with the affected partition paths."""
        partitions = collect_set(expr(partition_path_sql(self.layout.columns)))
        partitioned_df = self.layout.place(changes, base.buckets)
        changes, metrics = run_with_metrics(
            as_scratch_table, partitioned_df, partitions=partitions
        )
        return changes, set(metrics["partitions"])

    def _exchange(
        self,
        changes: DataFrame,
        affected_partitions: set[str],
        added_df: DataFrame,
        keys: Sequence[str],
        base: Snapshot,
        schema: StructType,
        notes: dict[str, Any],
    ) -> DataFrame:
        """Rewrite ``affected_partitions``, replacing rows whose key is in ``changes`` with ``added_df``.

        Return the previous contents of those partitions.
        """
        partition_filter = expr(
            in_list_sql(partition_path_sql(self.layout.columns), affected_partitions)
        )
        previous_df = self.read(partition_filter)
        folders = [
            folder
            for folder in base.folders
            if folder.partition("/")[2] not in affected_partitions
        ]
        if affected_partitions:
            key_lookup = _changed_keys(changes, keys)
            rewriter = (
                self._in_place() if key_lookup.leaves_in_place(previous_df) else self
            )
            unchanged_df = _anti_join_changed_keys(
                previous_df if rewriter is self else rewriter.read(partition_filter),
                key_lookup,
                keys,
            )
            if rewriter is not self:
                added_df = self.layout.distribute(
                    self.layout.place(added_df, base.buckets)
                )
            merged_df = unchanged_df.unionByName(added_df, allowMissingColumns=True)
            folders += rewriter.stage(merged_df.select(schema.names), base).folders
        self.publish(base, schema, folders, base.notes | notes)
        return previous_df

    def delete(self, condition: Column) -> None:
        """Delete the rows matching ``condition``, rewriting only the folders that contain them."""
        df, folder_sql = self.scan(base := self.snapshot()), partition_path_sql(
            ["write", *self.layout.columns]
        )
        affected_folders = {
            name
            for (name,) in df.filter(condition)
            .selectExpr(folder_sql)
            .distinct()
            .collect()
        }
        rewriter = self._in_place()
        remaining_df = rewriter.read(
            expr(in_list_sql(folder_sql, affected_folders))
            & ~condition.eqNullSafe(True)
        )
        new_folders = (
            [] if remaining_df.isEmpty() else rewriter.stage(remaining_df, base).folders
        )
        self.publish(
            base,
            remaining_df.schema,
            [name for name in base.folders if name not in affected_folders]
            + new_folders,
            base.notes,
        )

    def _in_place(self) -> Self:
        """Return the table instance used to read and rewrite existing rows."""
        return self

    def stage(
        self, rows: DataFrame, base: Snapshot, name: str | None = None
    ) -> StagedWrite:
        """Write rows to a new folder without committing them. Call :meth:`publish` to commit."""
        name, layout = (
            name or f"{SESSION_WRITE_PREFIX}{uuid.uuid4().hex[:16]}",
            self.layout,
        )

        def write_parquet(distributed_df: DataFrame) -> None:
            layout.sort(distributed_df).write.parquet(
                f"{self.path}/{name}", partitionBy=layout.columns or None
            )

        _, metrics = run_with_metrics(
            write_parquet,
            layout.distribute(layout.place(rows, base.buckets)),
            rows=count("*"),
        )
        pattern = "/".join([name, *(f"{column}=*" for column in layout.columns)])
        folders = (
            Folder(self.spark, self.path).names(pattern) if metrics["rows"] else []
        )
        return StagedWrite(folders, metrics["rows"], rows.drop(*layout.derived).schema)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been committed."""
        return self._scan_writes(staged.schema, staged.folders).select(
            staged.schema.names
        )

    def publish(
        self,
        base: Snapshot,
        schema: StructType,
        folders: list[str],
        notes: dict[str, Any],
    ) -> None:
        """Commit ``folders`` as the table's contents. Fails if another writer has committed since ``base``."""
        new_snapshot = Snapshot(
            base.version, schema.toNullable().jsonValue(), folders, notes, base.buckets
        )
        if new_snapshot != base:
            self._point_to(replace(new_snapshot, version=base.version + 1))

    def _point_to(self, snapshot: Snapshot) -> None:
        versions_dir = Folder(self.spark, f"{self.path}/_versions")
        versions_dir.publish_text(
            f"{snapshot.version:010d}.json", json.dumps(asdict(snapshot))
        )
        if self.on_change:
            self.on_change()

    def _with_partitions(self, schema: StructType) -> StructType:
        partition_schema = StructType.fromDDL(
            ", ".join(["write STRING", *self.layout.partitions])
        )
        return StructType(
            [
                *(
                    column
                    for column in schema
                    if column.name not in partition_schema.names
                ),
                *partition_schema,
            ]
        )

    def _scan_writes(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._with_partitions(schema))
        reader = self.spark.read.schema(self._with_partitions(schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *sorted({f"{self.path}/{folder.partition('/')[0]}" for folder in folders})
        )


@dataclass(frozen=True, kw_only=True)
class CompanionTable(Table):
    """A table whose snapshot is stored in the ``companion`` metadata of ``leader``, so one commit can update both."""

    leader: Table

    def snapshot(self) -> Snapshot:
        return Snapshot(**self.leader.note("companion", {}))

    def _point_to(self, snapshot: Snapshot) -> None:
        self.leader.annotate(companion=asdict(snapshot))


def _alias_key_columns(keys: Sequence[str]) -> list[str]:
    return [f"{key} AS _key{index}" for index, key in enumerate(keys)]


def _changed_keys(changes: DataFrame, keys: Sequence[str]) -> Lookup:
    keys_df = changes.selectExpr(*_alias_key_columns(keys)).distinct()
    return Lookup(keys_df, keys_df.columns)


def _anti_join_changed_keys(
    existing_df: DataFrame, key_lookup: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is not in ``key_lookup``. Small change sets never shuffle a large table."""
    return key_lookup.join(
        existing_df.selectExpr("*", *_alias_key_columns(keys)), "anti"
    ).select(existing_df.columns)


def _merge_schemas(base: Snapshot, incoming_schema: StructType) -> StructType:
    """Return the table's schema with any new columns appended. Raise ``ValueError`` on a type conflict."""
    schema = StructType.fromJson(base.schema) if base.schema else StructType()
    for column in incoming_schema.toNullable():
        if column.name not in schema.names:
            schema.add(column)
        elif column.dataType != schema[column.name].dataType:
            raise ValueError(
                f"Column {column.name} is stored as {schema[column.name].dataType.simpleString()}"
            )
    return schema
