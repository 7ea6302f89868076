"""Log tables that maintain an index of row counts per vehicle and minute.

Every write to the log also writes the index, under the same folder names. The log's snapshot pointer therefore
covers both, and they stay consistent after any load, merge, expiry, erasure or crash. Queries use the index for
date partition pruning, and incremental refreshes use it for change detection.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_sum
from pyspark.sql.types import StructType

from drivelake.functions.time import epoch_second
from drivelake.schemas import LOG_COLUMNS
from drivelake.session import with_small_splits
from drivelake.sources.layout import read_with_sized_splits
from drivelake.sources.session_catalog import NULL_PARTITION
from drivelake.sources.table import Snapshot, StagedWrite, Table

_INDEX_FILES_PER_TASK = 4
_MINUTE_INDEX_SCHEMA = "vehicle_id STRING, minute BIGINT, rows BIGINT, first_sec BIGINT, last_sec BIGINT, checksum BIGINT"


def aggregate_by_minute(
    log_df: DataFrame, checksum_cols: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Compute the row count, first and last second, and checksum per vehicle and epoch ``minute``.

    Either grouping key may be null. ``checksum`` covers ``checksum_cols`` and, like the row count, is additive
    across partial aggregates of the same minute.
    """
    agg_exprs = ("count(*) AS rows", "min(sec) AS first_sec", "max(sec) AS last_sec")
    return (
        log_df.withColumn("sec", epoch_second())
        .groupBy("vehicle_id", expr("floor(sec / 60) AS minute"), *extra_keys)
        .agg(*map(expr, agg_exprs), try_sum(F.hash(*checksum_cols)).alias("checksum"))
    )


@dataclass(frozen=True, kw_only=True)
class LogTable(Table):
    """The log table ``name``, partitioned by date and vehicle bucket."""

    name: str

    @property
    def index(self) -> Table:
        """The :func:`aggregate_by_minute` index of the current rows. A minute has one row per write that added to it."""
        layout = replace(self.layout, order=("vehicle_id", "minute"), spread=None)
        return _MinuteIndex(self.spark, f"{self.path}/_minutes", layout, log=self)

    def stage(
        self, df: DataFrame, base: Snapshot, name: str | None = None
    ) -> StagedWrite:
        staged = super().stage(df, base, name)
        if staged.folders:
            written_df = self._scan_writes(staged.schema, staged.folders)
            index_df = aggregate_by_minute(
                written_df, LOG_COLUMNS[self.name], *self.layout.columns
            )
            # The index is so small that file open overhead dominates, so size tasks by file count rather than bytes.
            index_df = index_df.repartition(
                len(staged.folders) // _INDEX_FILES_PER_TASK + 1, *self.layout.columns
            )
            self.index.stage(index_df, base, staged.folders[0].partition("/")[0])
        return staged

    def compact(self) -> int:
        df = read_with_sized_splits(
            self.spark, lambda session: replace(self, spark=session).read()
        )
        return self.replace(df, **self.snapshot().notes)

    def _fresh_start_for(self, df: DataFrame) -> Snapshot:
        # With a single bucket, deleting one vehicle would rewrite every other vehicle's rows for the same dates.
        return replace(self.snapshot(), buckets=self.layout.buckets_for(df))

    def _in_place(self) -> Self:
        # Stored rows are already range-partitioned, so skip the redundant count, sampling and shuffle.
        return replace(
            self,
            spark=with_small_splits(self.spark),
            layout=replace(self.layout, spread=None),
        )

    def days(self) -> dict[int | None, str]:
        """Map each epoch day with data (ascending, null last) to a fingerprint that changes when it is written to."""
        folders_by_day = defaultdict(str)
        for folder in self.snapshot().folders:
            date = re.search("/log_date=([^/]+)", folder)[1]
            folders_by_day[
                (
                    None
                    if date == NULL_PARTITION
                    else int(np.datetime64(date, "D").astype(int))
                )
            ] += folder
        days = sorted(folders_by_day, key=lambda day: (day is None, day))
        return {
            day: hashlib.sha256(folders_by_day[day].encode()).hexdigest()[:16]
            for day in days
        }


@dataclass(frozen=True, kw_only=True)
class _MinuteIndex(Table):
    log: Table

    def snapshot(self) -> Snapshot:
        log_snapshot = self.log.snapshot()
        return replace(
            log_snapshot,
            schema=log_snapshot.schema
            and StructType.fromDDL(_MINUTE_INDEX_SCHEMA).jsonValue(),
        )
