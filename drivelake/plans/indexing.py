"""Full rebuilds of the chunk dataset, the vector table and its cell index."""

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from drivelake.chunks import dataset, features
from drivelake.chunks.grid import CHUNK_SECONDS, ChunkGrid
from drivelake.chunks.text import describe_chunks
from drivelake.schemas import SCHEMAS
from drivelake.search.cell_index import CellIndex
from drivelake.search.encoders import Encoder, embed
from drivelake.sources.chunk_files import read_chunk_files
from drivelake.sources.scratch import releases_scratch
from drivelake.sources.store import Store

logger = logging.getLogger(__name__)


def select_vector_columns(embedded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and cast columns to match the vector table schema, followed by ``extra_cols``."""
    schema_fields = (column.split() for column in SCHEMAS["chunk_vectors"].split(","))
    return embedded_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema_fields),
        *extra_cols,
    )


@releases_scratch
def build_chunks(
    store: Store, gps: DataFrame, can: DataFrame, length: int = CHUNK_SECONDS, **notes
) -> int:
    """Overwrite the chunk dataset, removing all chunks from earlier runs. Return the number of chunks.

    The dataset has two tables. ``chunks/summaries`` has one row per chunk, with statistics for every signal.
    ``chunks/rows`` holds the GPS fixes, bucketed and sorted by vehicle and time; one file per chunk would create
    1,440 files per vehicle per day. Both tables share one snapshot pointer, so they are committed atomically.
    """
    summaries_table = store["chunks/summaries"]
    rows_table = store["chunks/rows"]
    summaries_base = summaries_table.fresh_start()
    rows_base = rows_table.fresh_start()
    staged_summaries = summaries_table.stage(
        features.build_chunk_summaries(ChunkGrid.of(gps, length), gps, can),
        summaries_base,
    )
    bucketed_rows = dataset.chunk_rows(
        gps, summaries_table.read_staged(staged_summaries), rows_base.buckets
    )
    folders, _, schema = rows_table.unshuffled().stage(bucketed_rows, rows_base)
    rows_snapshot = replace(
        rows_base,
        version=rows_base.version + 1,
        schema=schema.toNullable().jsonValue(),
        folders=folders,
    )
    notes |= {"length": length, "companion": asdict(rows_snapshot)}
    summaries_table.publish(
        summaries_base, staged_summaries.schema, staged_summaries.folders, notes
    )
    logger.info("Stored %d chunks", staged_summaries.rows)
    return staged_summaries.rows


def _replace_vectors(
    store: Store, descriptions: DataFrame, encoder: Encoder, *extra_cols: str
) -> int:
    count = store["chunk_embeddings"].reload(
        select_vector_columns(embed(descriptions, encoder), *extra_cols),
        encoder=encoder.name,
    )
    logger.info("Stored %d vectors", count)
    return count


def embed_chunks(store: Store, encoder: Encoder) -> int:
    """Overwrite the vector table with one row per stored chunk. If there are no chunks, skip the write and return 0."""
    summaries = store["chunks/summaries"].read()
    if summaries.isEmpty():
        logger.warning("There are no chunks to embed")
        return 0
    return _replace_vectors(store, describe_chunks(summaries), encoder)


@releases_scratch
def embed_chunk_files(store: Store, folder: str, encoder: Encoder) -> int:
    """Like :func:`embed_chunks`, but read from a folder with one file per chunk. Invalid files are quarantined."""
    files = read_chunk_files(store.spark, folder)
    store.quarantine("chunk_files").replace(
        files.filter("reason IS NOT NULL").select("source", "file_id", "reason")
    )
    valid_files = files.filter("reason IS NULL")
    if valid_files.isEmpty():
        logger.warning("There is no usable chunk file under %s", folder)
        return 0
    return _replace_vectors(
        store,
        describe_chunks(features.summarise_chunk_files(valid_files)),
        encoder,
        "file_id",
    )


def index_texts(
    store: Store,
    descriptions: DataFrame,
    encoder: Encoder,
    table_name: str = "chunk_embeddings",
) -> DataFrame:
    """Re-encode the descriptions from an existing vector table, overwrite ``table_name`` and return its rows."""
    store[table_name].replace(embed(descriptions, encoder), encoder=encoder.name)
    return store[table_name].read()


@releases_scratch
def build_cell_index(store: Store) -> int:
    """Index the vector table so searches can avoid a full scan. Return the number of chunks.

    The index identifies each chunk by a hash of its key; ``cell_index_chunks`` maps the hash back to the chunk.
    """
    vector_table = store["chunk_embeddings"]
    mapping_table = store["cell_index_chunks"]
    version = vector_table.snapshot().version
    entries = vector_table.read().withColumn(
        "entry", xxhash64("vehicle_id", "chunk_id")
    )
    CellIndex(store).build(entries.selectExpr("entry AS chunk_id", "vector"))
    return mapping_table.replace(entries.drop("vector"), vectors_version=version)
