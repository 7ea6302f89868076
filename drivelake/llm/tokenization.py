"""Encode a corpus into byte-level BPE tokens, decode it, and incrementally re-encode edited documents.

These jobs need no shuffle. The vocabulary is broadcast, and each task caches the prefixes it has encoded.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    size,
)

from drivelake.llm.bpe import ID_BYTES, PrefixEncoder, PrefixCache, Vocabulary
from drivelake.llm.buffers import to_list_array, to_struct_array, make_sliced_udf
from drivelake.llm.documents import text_or_empty, with_struct_fields

MAX_VOCABULARY_BYTES = 64 << 20


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    sizes = np.array([len(ids) // ID_BYTES for ids in packed])
    return to_list_array(np.frombuffer(b"".join(packed), "<i4"), sizes)


class _BatchCodec:
    """Encodes, decodes and edits Arrow batches. The lookup tables are built lazily in each task."""

    def __init__(self, rows: DataFrame, vocabulary: Vocabulary):
        if (
            sum(len(token) + ID_BYTES for token in vocabulary.ranks)
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError("The vocabulary is too large to send to every task")
        self._shared = rows.sparkSession.sparkContext.broadcast(
            (vocabulary.ranks, vocabulary.pattern)
        )

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        return PrefixEncoder(Vocabulary(*self._shared.value))

    @cached_property
    def _prefixes(self) -> PrefixCache:
        return PrefixCache(self._encoder)

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._shared.value[0].items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array, packed: bool) -> pa.Array:
        encoded = list(map(self._prefixes.encode, texts.to_pylist()))
        return pa.array(encoded, pa.binary()) if packed else _unpack_token_ids(encoded)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        if not pa.types.is_nested(token_ids.type):
            token_ids = _unpack_token_ids(token_ids.fill_null(b"").to_pylist())
        tokens = self._bytes_by_id.take(token_ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        return pc.binary_join(
            to_list_array(tokens, token_ids.value_lengths().fill_null(0).to_numpy()),
            b"",
        )

    def edit(self, *columns: pa.Array) -> pa.Array:
        rows = zip(*[column.to_pylist() for column in columns])
        texts, tables, ids = zip(*[self._encoder.edit(*row) for row in rows])
        list_type = pa.list_(pa.int32())
        return to_struct_array(
            text=pa.array(texts),
            last_tokens=pa.array(tables, list_type),
            token_ids=pa.array(ids, list_type),
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. No special tokens are added or recognised.

    The ids are an integer array or, if ``packed``, a single binary value of little-endian 32-bit integers, the
    format training data loaders read. A null or empty text has no tokens. Only the text column is used, so
    duplicate rows and rows with a null id are encoded like any other. Empty input returns no rows.
    """
    codec = _BatchCodec(docs, vocabulary)
    encode_udf = make_sliced_udf(
        lambda texts: codec.encode(texts, packed), "BINARY" if packed else "ARRAY<INT>"
    )
    token_count = length("token_ids") / ID_BYTES if packed else size("token_ids")
    return docs.withColumn("token_ids", encode_udf(text_or_empty())).withColumn(
        "n_tokens", token_count.cast("long")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids`` (array or packed). Null decodes to empty; unknown ids raise an error."""
    return encoded.withColumn(
        "decoded",
        make_sliced_udf(_BatchCodec(encoded, vocabulary).decode, "BINARY")(
            col("token_ids")
        ),
    )


def apply_edits(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the code points in ``[edit_start, edit_stop)`` of each text with ``insertion``.

    Updates ``text``, its prefix table ``last_tokens`` and its ``token_ids``, computing only the entries that the
    edit invalidated, or all of them if the table is null. Positions are zero-based and clamped to the text.
    A null start appends to the text, a null stop deletes nothing, and a null insertion inserts nothing.
    """
    text = text_or_empty()
    start = least(greatest(coalesce("edit_start", length(text)), lit(0)), length(text))
    prefix_table = coalesce(col("last_tokens").cast("ARRAY<INT>"), array())
    edit_udf = make_sliced_udf(
        _BatchCodec(rows, vocabulary).edit,
        "text STRING, last_tokens ARRAY<INT>, token_ids ARRAY<INT>",
    )
    insertion = coalesce("insertion", lit(""))
    return with_struct_fields(
        rows,
        edit_udf(text, prefix_table, start, greatest("edit_stop", start), insertion),
    )
