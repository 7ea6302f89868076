"""Clean up a step's scratch tables and checkpoints as soon as its result is persisted.

Only folders written by the step itself are deleted, whether it succeeds or fails. Folders created earlier or by
unrelated threads are not affected.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from drivelake.session import as_scratch_table, recording_scratch_tables
from drivelake.sources.files import Folder


@contextmanager
def _cleanup_scratch_folders(spark: SparkSession) -> Iterator[list[str]]:
    scratch_folders = []
    try:
        yield scratch_folders
    finally:
        for folder in scratch_folders:
            Folder(spark, folder).remove()


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in the block on exit.

    The block must write or collect all its results. DataFrames computed inside it must not be used afterwards.
    """
    with (
        _cleanup_scratch_folders(spark) as scratch_folders,
        recording_scratch_tables(scratch_folders),
    ):
        yield


def releases_scratch[**P, T](job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job so that its scratch data is deleted when it finishes.

    The job must take a store as its first argument and return only plain values or permanently stored data.
    """

    @wraps(job)
    def wrapper(store, *args, **kwargs) -> T:
        with releasing_scratch(store.spark):
            return job(store, *args, **kwargs)

    return wrapper


def materialize_and_clean_up(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``step`` as a scratch table and delete its intermediate scratch data.

    Calls can be nested: an inner call's result is cleaned up by the outer call. The step must not expose any
    DataFrame other than the one it returns.
    """
    with _cleanup_scratch_folders(spark) as scratch_folders:
        with recording_scratch_tables(scratch_folders):
            df = step()
        return as_scratch_table(df)
