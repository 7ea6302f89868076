"""Similarity search queries for the saved search requests."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from drivelake.chunks.features import build_chunk_summaries
from drivelake.chunks.grid import ChunkGrid
from drivelake.chunks.text import describe_chunks, describe_logs
from drivelake.functions.numeric import is_finite
from drivelake.functions.time import timestamp
from drivelake.functions.vectors import is_valid_vector
from drivelake.plans import indexing, serving, workflow
from drivelake.queries.ingestion import upload_folder
from drivelake.search import exact, quantized
from drivelake.search.cell_index import CellIndex, recall
from drivelake.search.distilled import DistilledEncoder
from drivelake.search.encoders import (
    Encoder,
    SentenceModelEncoder,
    TokenCountEncoder,
    embed,
)
from drivelake.search.hits import merge_hits_into_episodes, get_readings_for_hits
from drivelake.search.profiles import find_similar_profiles
from drivelake.session import checkpointed, run_concurrently
from drivelake.sources.dataset import read_logs, read_table
from drivelake.sources.store import Store

_TEXT_HIT_COLUMNS = ("text_repr", "num_rows", "start_ts", "end_ts")


def _load_vector_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact.build_vector_queries(read_table(spark, data_dir, "search_requests"))


def _run_text_searches(store: Store, data_dir: str, encoder: Encoder) -> DataFrame:
    queries = exact.build_text_queries(
        read_table(store.spark, data_dir, "search_requests"), encoder
    )
    hits = exact.search(
        queries, store["chunk_embeddings"].read(), exact.CHUNK_KEY, _TEXT_HIT_COLUMNS
    )
    return hits.withColumn("chunk_id", col("chunk_id").cast("int"))


def search_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact cosine similarity search over all archived vectors for each query vector.

    Returns one row per request and ``rank`` up to its ``top_k``, with the chunk summary and ``similarity``.
    Requests with an invalid vector or a ``top_k`` outside 1 to 50 return no rows. Raises ``LookupError`` if the
    archive is empty.
    """
    archive = serving.require_vectors(read_table(spark, data_dir, "chunk_vectors"))
    return exact.search(_load_vector_queries(spark, data_dir), archive)


def search_filtered(
    spark: SparkSession,
    data_dir: str,
    min_speed: float = 20,
    min_rows: int = 30,
    since: str = "2023-09-01 00:00:00",
) -> DataFrame:
    """Search only the chunks that meet the mean speed, row count and start time thresholds.

    Returns one row per request and ``rank``. Filtering happens before ranking, so excluded chunks do not count
    towards ``top_k``.
    """
    candidates = read_table(spark, data_dir, "chunk_vectors").filter(
        is_finite("speed_mean")
        & (col("speed_mean") >= min_speed)
        & (col("num_rows") >= min_rows)
        & (col("start_ts") >= timestamp(since))
        & is_valid_vector()
    )
    return exact.search(
        _load_vector_queries(spark, data_dir),
        candidates,
        columns=("vehicle_id", "speed_mean", "start_ts"),
    )


def search_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by their best-matching chunk, so that one long drive cannot dominate the results.

    Returns one row per request and ``rank``: the vehicle, its best chunk, and its total chunk count in
    ``vehicle_chunks``.
    """
    return exact.search_vehicles(
        _load_vector_queries(spark, data_dir),
        read_table(spark, data_dir, "chunk_vectors"),
    )


def search_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent search hits into episodes, so that an event such as a long traffic jam is one result.

    Returns one row per request and episode: a run of exact hits from one vehicle with gaps of at most two minutes.
    """
    archive = read_table(spark, data_dir, "chunk_vectors").filter(is_valid_vector())
    hits = exact.search(
        _load_vector_queries(spark, data_dir),
        archive,
        columns=("vehicle_id", "start_ts", "end_ts"),
    )
    return merge_hits_into_episodes(hits)


def search_by_text(
    spark: SparkSession, data_dir: str, encoder: Encoder = TokenCountEncoder()
) -> DataFrame:
    """Search the archive by free text, embedding chunk descriptions and queries with the same encoder.

    The output schema matches :func:`search_chunks`. The default encoder is lexical, not semantic.
    """
    store = Store.scratch(spark)
    archive = read_table(spark, data_dir, "chunk_vectors")
    indexing.index_texts(
        store, archive.filter(encoder.can_encode(col("text_repr"))), encoder
    )
    return serving.search_texts(
        store,
        read_table(spark, data_dir, "search_requests"),
        encoder,
        exact.ARCHIVE_KEY,
    )


def search_by_sentence_model(
    spark: SparkSession, data_dir: str, encoder: SentenceModelEncoder | None = None
) -> DataFrame:
    """Chunk the logs and run a semantic search, embedding chunks and queries with a pretrained sentence model.

    Returns one row per request and ``rank``, with the chunk's key, text, timestamps and ``similarity``. Raises
    ``ImportError`` if the model's library is not installed.
    """
    store = Store.scratch(spark)
    encoder = encoder or SentenceModelEncoder()
    store.declare()
    indexing.build_chunks(store, *read_logs(spark, data_dir))
    indexing.embed_chunks(store, encoder)
    return _run_text_searches(store, data_dir, encoder)


def search_by_distilled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a semantic search over the log chunks with an encoder distilled from the archived vectors.

    Does not need the sentence model, as requests use their stored ``q_vector``. The results approximate those
    of :func:`search_by_sentence_model`.
    """
    encoder = DistilledEncoder(read_table(spark, data_dir, "chunk_vectors"))
    index = embed(describe_logs(*read_logs(spark, data_dir)), encoder)
    return exact.search(
        _load_vector_queries(spark, data_dir), index, exact.CHUNK_KEY, _TEXT_HIT_COLUMNS
    )


def csv_to_search(
    spark: SparkSession, data_dir: str, encoder: Encoder = TokenCountEncoder()
) -> DataFrame:
    """Run the pipeline end to end: CSV ingestion, chunking, embedding and text search.

    Returns one row per request and ``rank``, with the chunk's key, text, timestamps and ``similarity``.
    """
    store = Store.scratch(spark)
    workflow.run_stages(store, upload_folder(spark, data_dir), encoder)
    return _run_text_searches(store, data_dir, encoder)


def search_hit_readings(
    spark: SparkSession, data_dir: str, encoder: Encoder = TokenCountEncoder()
) -> DataFrame:
    """Fetch the raw CAN readings for the text search hits, so that they can be plotted.

    Returns one row per CAN row in any matched chunk, with the number of ``requests`` that matched the chunk
    and its ``best_rank`` among them.
    """
    gps, can = read_logs(spark, data_dir)
    grid = ChunkGrid.of(gps)
    index = embed(describe_chunks(build_chunk_summaries(grid, gps, can)), encoder)
    queries = exact.build_text_queries(
        read_table(spark, data_dir, "search_requests"), encoder
    )
    return get_readings_for_hits(
        grid, exact.search(queries, index, exact.CHUNK_KEY, ["window_start"]), can
    )


def search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cell index and run an approximate nearest neighbour search that probes only the nearest cells.

    Returns one row per request and ``rank``, with the exact cosine similarity. A few true neighbours may be
    missed; :func:`search_approx_recall` measures the recall.
    """
    index = CellIndex(Store.scratch(spark))
    index.build(read_table(spark, data_dir, "chunk_vectors"))
    return index.search(_load_vector_queries(spark, data_dir))


def search_approx_recall(
    spark: SparkSession, data_dir: str, probes: Sequence[int] = (1, 3, 9)
) -> DataFrame:
    """Measure the cell index's recall against exact search, for tuning the number of probes.

    Returns one row per ``probes`` value and request: the expected hit count (``wanted``), the ``true_hits``
    found, and their ratio.
    """
    archive = read_table(spark, data_dir, "chunk_vectors")
    queries = _load_vector_queries(spark, data_dir)
    index = CellIndex(Store.scratch(spark))
    index.build(archive)
    ground_truth = checkpointed(
        exact.search(queries, archive.filter(is_valid_vector()), columns=())
    )
    results = run_concurrently(
        spark, *(partial(index.search, queries, num_probes) for num_probes in probes)
    )
    reports = (
        recall(hits, ground_truth).selectExpr(f"{num_probes} AS probes", "*")
        for num_probes, hits in zip(probes, results)
    )
    return reduce(DataFrame.union, reports)


def search_quantized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the archived vectors to a quarter of their size, store them, and search only the quantized copy.

    Returns one row per request and ``rank``; ``similarity`` is the approximate cosine similarity.
    """
    codes = Store.scratch(spark).save(
        "chunk_codes", quantized.quantize(read_table(spark, data_dir, "chunk_vectors"))
    )
    return quantized.search_codes(_load_vector_queries(spark, data_dir), codes)


def similar_chunks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five nearest neighbours of every archived chunk, for "more like this" browsing.

    Returns one row per chunk and ``rank``, with ``neighbour_id`` and the exact cosine similarity. Candidates
    come from the cell index, so a few true neighbours may be missed.
    """
    store = Store.scratch(spark)
    archive = read_table(spark, data_dir, "chunk_vectors")
    index = CellIndex(store)
    index.build(archive)
    return store.save("chunk_neighbours", index.neighbours(archive))


def similar_speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar speed profiles, using the five profiles with the most speed variation as queries.

    Returns one row per query profile and each of its ten nearest chunks from other vehicles, by dynamic time
    warping ``distance``.
    """
    return find_similar_profiles(read_table(spark, data_dir, "gps_log"))
