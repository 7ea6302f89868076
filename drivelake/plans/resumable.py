"""Resumable build of chunks and embeddings that skips completed work after a restart.

Model inference is slow, so descriptions are split into shards and each completed shard is checkpointed
in the vector table's metadata. Searches keep reading the previous index until all shards are complete.
"""

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from drivelake.chunks.text import describe_chunks
from drivelake.plans.indexing import build_chunks, select_vector_columns
from drivelake.search.encoders import Encoder, embed
from drivelake.sources.store import Store
from drivelake.sources.table import Table


@dataclass
class _Progress:
    """Encoding checkpoint for one descriptions version. ``shards`` maps each completed shard to its staged folders."""

    descriptions_version: int
    encoder: str
    attempt: int = 1
    shards: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def resume(
        cls, vectors: Table, descriptions: Table, encoder: Encoder
    ) -> "_Progress":
        """Resume from the saved checkpoint, or start over if the descriptions version or encoder has changed."""
        initial = cls(descriptions.snapshot().version, encoder.name)
        saved = vectors.note("progress", {})
        if (saved.get("descriptions_version"), saved.get("encoder")) != (
            initial.descriptions_version,
            initial.encoder,
        ):
            return initial
        return cls(**saved | {"attempt": saved["attempt"] + 1})


def _store_descriptions(
    store: Store, gps: DataFrame, can: DataFrame, build_id: str, shards: int
) -> Table:
    """Write the chunks and their sharded descriptions, skipping whichever this build has already written."""
    if store["chunks/summaries"].note("build") != build_id:
        build_chunks(store, gps, can, build=build_id)
    descriptions = store["chunk_descriptions"]
    if descriptions.note("build") != build_id:
        shard = expr(f"pmod(hash(vehicle_id, chunk_id), {shards})")
        descriptions_df = describe_chunks(store["chunks/summaries"].read()).drop(
            "signals"
        )
        descriptions.replace(descriptions_df.withColumn("shard", shard), build=build_id)
    return descriptions


def build_index(
    store: Store,
    gps: DataFrame,
    can: DataFrame,
    encoder: Encoder,
    build_id: str,
    shards: int = 4,
    shards_per_run: int | None = None,
) -> bool:
    """Start or resume the build identified by ``build_id``, and return whether the index is complete.

    Each run encodes at most ``shards_per_run`` shards (by default, all remaining shards). The ``attempt``
    column records which run produced each vector.
    """
    vectors = store["chunk_embeddings"]
    if (vectors.note("build"), vectors.note("encoder")) == (build_id, encoder.name):
        return True
    descriptions = _store_descriptions(store, gps, can, build_id, shards)
    progress = _Progress.resume(vectors, descriptions, encoder)

    def encode_descriptions(df: DataFrame) -> DataFrame:
        return select_vector_columns(
            embed(df, encoder).withColumn("attempt", lit(progress.attempt)), "attempt"
        )

    non_empty_shards = (
        folder.rpartition("=")[2] for folder in descriptions.snapshot().folders
    )
    pending_shards = [
        shard for shard in non_empty_shards if shard not in progress.shards
    ]
    for shard in pending_shards[:shards_per_run]:
        shard_df = descriptions.read(col("shard") == int(shard))
        progress.shards[shard] = vectors.stage(
            encode_descriptions(shard_df), vectors.snapshot()
        ).folders
        vectors.annotate(progress=asdict(progress))
    if shards_per_run is not None and len(pending_shards) > shards_per_run:
        return False

    folders = [
        folder for shard_folders in progress.shards.values() for folder in shard_folders
    ]
    schema = encode_descriptions(descriptions.read()).schema
    vectors.publish(
        vectors.snapshot(),
        schema,
        folders,
        {"encoder": encoder.name, "build": build_id},
    )
    return True
