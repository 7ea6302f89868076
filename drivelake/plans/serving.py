"""User-facing read operations on a store: chunk listing, chunk previews, similarity search and log queries.

Malformed requests raise ``ValueError``. Requests for data that is not in the store raise ``LookupError``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from drivelake.chunks import catalog, dataset
from drivelake.logs import excerpts
from drivelake.operators.neighbours import MAX_TOP_K
from drivelake.search import exact
from drivelake.search.cell_index import CellIndex
from drivelake.search.encoders import Encoder, get_encoder
from drivelake.session import checkpointed, run_concurrently
from drivelake.sources.store import Store


def list_chunks(store: Store) -> DataFrame:
    """Return the catalog of stored chunks."""
    return catalog.catalog(store["chunks/summaries"].read())


def preview_chunk(
    store: Store,
    chunk_id: int,
    vehicle_id: str | None = None,
    limit: int = catalog.PREVIEW_ROWS,
) -> DataFrame:
    """Return the first rows of a chunk. If ``vehicle_id`` is omitted, match ``chunk_id`` across all vehicles."""
    chunks = dataset.lookup_chunk(
        store["chunks/summaries"], store["chunks/rows"], chunk_id, vehicle_id
    )
    if chunks.summaries.isEmpty():
        raise LookupError(
            f"There is no chunk {chunk_id}"
            + (f" of {vehicle_id!r}" if vehicle_id else "")
        )
    return catalog.get_first_rows(chunks.rows, limit)


def get_requested_chunks(store: Store, requests: DataFrame) -> dataset.Chunks:
    """Look up the chunks listed in ``requests``. Requests for unknown chunks are quarantined as ``not_found``."""
    chunks = dataset.lookup_chunks(
        store["chunks/summaries"],
        store["chunks/rows"],
        catalog.get_requested_keys(requests),
    )
    store.quarantine("chunk_requests").replace(
        catalog.find_unknown_chunks(chunks.summaries, requests)
    )
    return chunks


def preview_chunks(store: Store, requests: DataFrame) -> DataFrame:
    """Return a chunk preview for each request, looking up the chunks with :func:`get_requested_chunks`."""
    return catalog.build_previews(get_requested_chunks(store, requests).rows, requests)


def require_vectors(index: DataFrame) -> DataFrame:
    """Return ``index``, or raise if it is empty, since that would look like a successful search with no hits."""
    if index.isEmpty():
        raise LookupError("No vectors are stored yet")
    return index


def _resolve_encoder(store: Store, encoder: Encoder | None) -> Encoder:
    """Return the encoder that built the index. Raise if the index is empty or ``encoder`` does not match."""
    table = store["chunk_embeddings"]
    require_vectors(table.read())
    index_encoder_name = table.note("encoder", "unknown")
    encoder = encoder or get_encoder(index_encoder_name)
    if encoder.name != index_encoder_name:
        raise ValueError(
            f"The index was made by the encoder {index_encoder_name}, so it cannot be searched with {encoder.name}"
        )
    return encoder


def search_texts(
    store: Store,
    requests: DataFrame,
    encoder: Encoder | None = None,
    key_columns: Sequence[str] = exact.CHUNK_KEY,
) -> DataFrame:
    """Run a batch of text searches. ``encoder`` defaults to, and must match, the encoder that built the index."""
    queries = exact.build_text_queries(requests, _resolve_encoder(store, encoder))
    return exact.search(queries, store["chunk_embeddings"].read(), key_columns)


def _search_cells(
    store: Store, request: DataFrame, encoder: Encoder | None
) -> DataFrame:
    """Run one text search against the cell index, reading chunk details only for the hits."""
    query = exact.build_text_queries(request, _resolve_encoder(store, encoder))
    chunks = store["cell_index_chunks"]
    if chunks.note("vectors_version") != store["chunk_embeddings"].snapshot().version:
        raise LookupError(
            "There is no cell index of the current vectors; build one first"
        )
    hits = checkpointed(
        CellIndex(store).search(query).withColumnRenamed("chunk_id", "entry")
    )
    entry_ids = [hit.entry for hit in hits.take(MAX_TOP_K)]
    enriched_hits = hits.join(chunks.read(col("entry").isin(entry_ids)), "entry")
    return enriched_hits.select(
        "request_id", "rank", *exact.CHUNK_KEY, *exact.HIT_COLUMNS, "similarity"
    )


def search_text(
    store: Store,
    text: str,
    top_k: int = exact.DEFAULT_TOP_K,
    encoder: Encoder | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Return the ``top_k`` chunks whose descriptions are most similar to ``text``, ordered by rank.

    An ``approximate`` search scans only the nearest cells of the cell index, and may miss a few hits.
    """
    if text is None:
        raise ValueError("A search needs a text")
    if not 1 <= top_k <= MAX_TOP_K:
        raise ValueError(f"top_k must be from 1 to {MAX_TOP_K}, not {top_k}")
    request = store.spark.sql(
        "SELECT 0L AS request_id, :text AS q, :top_k AS top_k",
        {"text": text, "top_k": top_k},
    )
    hits = (
        _search_cells(store, request, encoder)
        if approximate
        else search_texts(store, request, encoder)
    )
    return hits.drop("request_id").orderBy("rank").limit(top_k)


def query_log(
    store: Store,
    log_name: str = excerpts.DEFAULT_LOG,
    vehicle_id: str | None = None,
    start: str | None = None,
    end: str | None = None,
    limit: int = excerpts.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the earliest log rows for a vehicle and an inclusive time range, pruning other date partitions."""
    return excerpts.read_stored_excerpt(
        store.log(log_name), vehicle_id, start, end, limit
    )


def query_logs(store: Store, log_name: str, requests: DataFrame) -> DataFrame:
    """Run the queries in ``requests`` that target one stored log. Rejected requests are quarantined."""
    log = store.log(log_name)
    parsed_requests = excerpts.parse_requests(requests)
    rejected_requests = parsed_requests.filter("outcome != 'ok'").withColumnRenamed(
        "outcome", "reason"
    )
    results, _ = run_concurrently(
        store.spark,
        lambda: excerpts.read_stored_excerpts(log, parsed_requests),
        lambda: store.quarantine("log_requests").replace(rejected_requests),
    )
    return results
