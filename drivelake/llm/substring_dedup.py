"""Remove duplicate passages from documents using content-defined chunking.

A rolling gear hash (Xia et al., Performance Evaluation 2014) is computed over the bytes, and a chunk starts at
each word whose hash is the minimum of a sliding window of words. Boundaries depend only on nearby text, so a
passage is chunked the same way regardless of its position or of earlier insertions. Unlike mask-based
chunking, this also bounds the offset of the first shared boundary within a passage.

A chunk whose digest occurred earlier is a duplicate, and a passage-length run of duplicates is removed. Since
passages start and end inside chunks, the words around each run are then verified exactly. This finds the
true passage boundaries and determines whether a shorter run is part of a duplicate passage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, inline, when

from drivelake.llm.buffers import (
    PADDING_BYTES,
    NON_WHITESPACE_TABLE,
    Spans,
    TextBuffer,
    to_list_array,
    to_struct_array,
    make_sliced_udf,
    sizes_to_offsets,
    splitmix64,
    count_hashes_per_owner,
    expand_runs,
    hash_ngrams,
)
from drivelake.llm.documents import document_rank, left_join_fields
from drivelake.llm.joins import KeySummary, prefilter_by_bitmap
from drivelake.session import as_scratch_table

# The hash has 16 bits and shifts one bit per byte, so its window is the same size as the buffer padding.
_GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

# Characters from U+3000 up have a UTF-8 lead byte of at least this value; most of their scripts use no spaces.
_FIRST_IDEOGRAPH_BYTE = 0xE3

_SPANS_SCHEMA = "held ARRAY<BIGINT>, asked ARRAY<BIGINT>"
_RESULT_SCHEMA = "text STRING, removed_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, removed_bytes BIGINT"


class Chunks(NamedTuple):
    """Parallel arrays describing a buffer's chunks in order: byte range, text index, word count and digest."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    digests: np.ndarray


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the window in each vectorised pass."""
    hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def find_word_spans(buffer: TextBuffer) -> Spans:
    """Return the byte ranges of whitespace-delimited words. Each ideograph also starts a new word."""
    in_word = buffer.mask(NON_WHITESPACE_TABLE)
    is_ideograph = buffer.data[1:] >= _FIRST_IDEOGRAPH_BYTE
    starts = np.flatnonzero((in_word[1:] > in_word[:-1]) | is_ideograph) + 1
    stops = np.flatnonzero(in_word[:-1] & (is_ideograph | ~in_word[1:])) + 1
    words_per_text = np.diff(np.searchsorted(starts, buffer.starts), append=len(starts))
    return Spans(starts, stops, np.repeat(np.arange(len(buffer)), words_per_text))


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of at most ``window_words`` words, and about half that on average."""

    window_words: int = 12

    def words_lost(self) -> tuple[int, int]:
        """Return the maximum number of words a duplicate passage can extend before and after its duplicate chunks."""
        return self.window_words + PADDING_BYTES // 2 - 1, self.window_words

    def chunks(self, buffer: TextBuffer, words: Spans) -> Chunks:
        word_starts, _, owners = words
        # Pack the word index into the low 32 bits, so the minimum also identifies the word and the leftmost wins ties.
        keys = compute_gear_hashes(buffer.data)[word_starts - 1].astype(
            np.int64
        ) << 32 | np.arange(len(word_starts))
        num_windows = max(len(word_starts) - self.window_words + 1, 0)
        window_min = keys[:num_windows].copy()
        for offset in range(1, self.window_words):
            np.minimum(window_min, keys[offset : offset + num_windows], out=window_min)
        is_boundary = np.diff(owners, prepend=-1) != 0
        is_boundary[
            window_min[owners[:num_windows] == owners[self.window_words - 1 :]]
            & 0xFFFFFFFF
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = word_starts[boundaries]
        owners = owners[boundaries]
        stops = np.minimum(np.append(starts, len(buffer.raw))[1:], buffer.stops[owners])
        # Also hash the bytes that determined the boundary, or a chunk of one common word would match everywhere.
        digests = buffer.hashes(starts - PADDING_BYTES, stops)
        return Chunks(
            starts, stops, owners, np.diff(boundaries, append=len(word_starts)), digests
        )


def _flag_repeated_digests(
    digests: np.ndarray, owners: np.ndarray, known_digests: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each digest occurs earlier in its text, and whether it occurs there more than once.

    ``known_digests`` has one list per text, whose entries count as earlier occurrences.
    """
    known = known_digests.flatten().to_numpy().view(np.uint64)
    known_owners = np.repeat(
        np.arange(len(known_digests)),
        known_digests.value_lengths().fill_null(0).to_numpy(),
    )
    is_first, counts = count_hashes_per_owner(
        np.concatenate([known, digests]), np.concatenate([known_owners, owners])
    )
    return ~is_first[len(known) :], counts[len(known) :] > 1


def _find_marked_runs(mask: np.ndarray, owners: np.ndarray) -> Spans:
    """Return the ranges of consecutive true elements in ``mask``, split at text boundaries."""
    masked_owners = np.where(mask, owners, -1)
    starts = np.flatnonzero(mask & (np.diff(masked_owners, prepend=-1) != 0))
    return Spans(
        starts,
        np.flatnonzero(mask & (np.diff(masked_owners, append=-1) != 0)) + 1,
        owners[starts],
    )


class _ChunkedTexts:
    """Executor-side operations on a batch of chunked texts. A *span* is any ``passage_words`` consecutive words."""

    def __init__(self, texts: pa.Array, chunker: Chunker, passage_words: int):
        self._is_null = texts.is_null().to_numpy(zero_copy_only=False)
        self._buffer = TextBuffer(texts)
        self._words = find_word_spans(self._buffer)
        self._chunks = chunker.chunks(self._buffer, self._words)
        self._size, (self._lead, self._trail) = passage_words, chunker.words_lost()

    def _runs(self, known_digests: pa.Array) -> list[Spans]:
        """Return word ranges for runs of previously seen chunks, and for runs of chunks that occur more than once."""
        word_offsets = sizes_to_offsets(self._chunks.words)
        owners = self._chunks.owners
        runs = [
            _find_marked_runs(mask, owners)
            for mask in _flag_repeated_digests(
                self._chunks.digests, owners, known_digests
            )
        ]
        return [
            Spans(word_offsets[starts], word_offsets[stops], run_owners)
            for starts, stops, run_owners in runs
        ]

    def _spans_around(self, runs: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate spans around each run: first word index, digest, and whether it extends past the run."""
        is_long = runs.stops - runs.starts >= self._size - self._lead - self._trail
        starts, stops, owners = (column[is_long] for column in runs)
        text_starts = sizes_to_offsets(self._buffer.count(self._words.owners))
        context_starts = np.maximum(starts - self._lead, text_starts[owners])
        run_ids, offsets = expand_runs(
            np.minimum(stops + self._trail, text_starts[owners + 1]) - context_starts
        )
        word_indices = context_starts[run_ids] + offsets
        hashes = self._buffer.hashes(
            self._words.starts[word_indices], self._words.stops[word_indices]
        )
        digests, ngram_starts = hash_ngrams(hashes, run_ids, self._size)
        span_starts, unique_indices = np.unique(
            word_indices[ngram_starts], return_index=True
        )
        run_ids = run_ids[ngram_starts[unique_indices]]
        return (
            span_starts,
            digests[unique_indices],
            (span_starts < starts[run_ids])
            | (span_starts + self._size > stops[run_ids]),
        )

    def _by_text(self, values: np.ndarray | pa.Array, owners: np.ndarray) -> pa.Array:
        return to_list_array(values, self._buffer.count(owners))

    def distinct_chunks(self) -> pa.Array:
        """Return each text's distinct chunk digests, with the total number of words that each digest covers."""
        is_first, counts = count_hashes_per_owner(
            self._chunks.digests, self._chunks.owners
        )
        digests = self._chunks.digests.view(np.int64)
        words = (self._chunks.words * counts).astype(np.int32)
        return self._by_text(
            to_struct_array(digest=digests[is_first], words=words[is_first]),
            self._chunks.owners[is_first],
        )

    def spans_to_check(self, seen: pa.Array, shared: pa.Array) -> pa.Array:
        """Return the span digests each text may share with others (``held``) and those it needs verified (``asked``)."""
        shared_starts, shared_digests, _ = self._spans_around(self._runs(shared)[1])
        probe_starts, probe_digests, needs_check = self._spans_around(
            self._runs(seen)[0]
        )
        return to_struct_array(
            held=self._by_text(
                shared_digests.view(np.int64), self._words.owners[shared_starts]
            ),
            asked=self._by_text(
                probe_digests[needs_check].view(np.int64),
                self._words.owners[probe_starts[needs_check]],
            ),
        )

    def _repeated_words(self, seen: pa.Array, confirmed: pa.Array) -> Spans:
        duplicate_runs, recurring_runs = self._runs(seen)
        span_starts, digests, _ = self._spans_around(recurring_runs)
        span_starts = span_starts[
            _flag_repeated_digests(digests, self._words.owners[span_starts], confirmed)[
                0
            ]
        ]
        is_long = duplicate_runs.stops - duplicate_runs.starts >= self._size
        num_words = len(self._words.owners)
        start_counts = np.bincount(
            np.append(span_starts, duplicate_runs.starts[is_long]),
            minlength=num_words + 1,
        )
        stop_counts = np.bincount(
            np.append(span_starts + self._size, duplicate_runs.stops[is_long]),
            minlength=num_words + 1,
        )
        return _find_marked_runs(
            np.cumsum(start_counts - stop_counts)[:num_words] > 0, self._words.owners
        )

    def cut_out(self, seen: pa.Array, confirmed: pa.Array) -> pa.Array:
        """Remove duplicate passages from each text, given the chunk and span digests found in earlier documents."""
        buffer, (first_words, stop_words, owners) = self._buffer, self._repeated_words(
            seen, confirmed
        )
        text_offsets = buffer.starts[owners]
        starts = self._words.starts[first_words] - text_offsets
        stops = self._words.stops[stop_words - 1] - text_offsets
        kept_segments = [[] for _ in buffer.parts]
        cursors = [0] * len(buffer)
        for owner, start, stop in zip(owners.tolist(), starts.tolist(), stops.tolist()):
            kept_segments[owner].append(buffer.parts[owner][cursors[owner] : start])
            cursors[owner] = stop
        deduped = [
            b"".join([*segments, text[cursor:]])
            for segments, text, cursor in zip(kept_segments, buffer.parts, cursors)
        ]
        return to_struct_array(
            text=pa.array(deduped, pa.string(), mask=self._is_null),
            removed_spans=self._by_text(
                to_struct_array(start=starts, stop=stops), owners
            ),
            removed_bytes=np.bincount(owners, stops - starts, len(buffer)).astype(
                np.int64
            ),
        )


def _find_first_owners(occurrences: DataFrame) -> KeySummary:
    """Return the ``owner`` (minimum ``rank``) of each ``digest`` that occurs more than once."""
    owners = occurrences.groupBy("digest").agg(
        F.min("rank").alias("owner"), count("*").alias("holders")
    )
    return KeySummary(owners.filter("holders > 1"), "digest", "holders")


def _find_candidate_documents(doc_chunks: DataFrame, min_words: int) -> DataFrame:
    """Return documents with at least ``min_words`` words in ``shared`` chunks, and the chunks ``seen`` in earlier ones."""
    occurrences = doc_chunks.select("rank", inline("chunks"))
    seen = collect_set(when(col("rank") != col("owner"), col("digest")))
    return (
        _find_first_owners(occurrences)
        .pick(occurrences, spread_by="rank")
        .groupBy("rank")
        .agg(
            seen.alias("seen"),
            collect_set("digest").alias("shared"),
            F.sum("words").alias("words"),
        )
        .filter(col("words") >= min_words)
    )


def _confirm_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return each document's ``asked`` span digests that also occur in an earlier document."""
    probes, occurrences = (
        spans.select("rank", explode(name).alias("digest"))
        for name in ("asked", "held")
    )
    owners = _find_first_owners(
        prefilter_by_bitmap(occurrences, col("digest"), probes.select("digest"))
    )
    duplicates = owners.pick(probes, spread_by="rank").filter("rank != owner")
    return duplicates.groupBy("rank").agg(collect_set("digest").alias("confirmed"))


def dedup_substrings(
    docs: DataFrame, passage_words: int = 50, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, either in the same document or in one with a smaller id.

    Every verbatim duplicate of at least ``passage_words`` words is removed in full, as is any sequence of that
    length made up of previously seen chunks. Shorter duplicates are never removed, and the whitespace around a
    removed passage is preserved. Each ideograph counts as a word. A removal covers several chunks, so a chance
    collision of their 64-bit digests cannot cause one.

    Replaces ``text`` and adds ``removed_spans`` (UTF-8 byte offsets into the original text) and ``removed_bytes``.
    Null and empty texts are unchanged. Rows with the same id are not deduplicated against each other, and rows
    with a null id are ordered last. Empty input returns no rows.
    """
    min_words = passage_words - sum(chunker.words_lost())
    if min_words <= chunker.window_words:
        raise ValueError("passage_words is too small for chunks of this size")

    def apply_as_udf(
        method: Callable[..., pa.Array], result_type: str, *digest_columns: Column
    ) -> Column:
        def process_batch(texts: pa.Array, *known_digests: pa.Array) -> pa.Array:
            return method(_ChunkedTexts(texts, chunker, passage_words), *known_digests)

        return make_sliced_udf(process_batch, result_type)(
            col("text").cast("string"), *digest_columns
        )

    texts = docs.select(document_rank().alias("rank"), "text")
    chunks = apply_as_udf(
        _ChunkedTexts.distinct_chunks, "ARRAY<STRUCT<digest: BIGINT, words: INT>>"
    ).alias("chunks")
    candidates = as_scratch_table(
        _find_candidate_documents(
            as_scratch_table(texts.select("rank", chunks)), min_words
        )
    )
    spans = apply_as_udf(
        _ChunkedTexts.spans_to_check, _SPANS_SCHEMA, col("seen"), col("shared")
    ).alias("spans")
    joined = prefilter_by_bitmap(texts, col("rank"), candidates.select("rank")).join(
        candidates.hint("shuffle_hash"), "rank"
    )
    confirmed = _confirm_duplicate_spans(
        as_scratch_table(joined.select("rank", spans).select("rank", "spans.*"))
    )
    duplicates = (
        candidates.filter("size(seen) > 0")
        .select("rank", "seen")
        .join(confirmed, "rank", "left")
    )

    def remove_duplicates(match: Column) -> Column:
        return apply_as_udf(
            _ChunkedTexts.cut_out, _RESULT_SCHEMA, match["seen"], match["confirmed"]
        )

    return left_join_fields(
        docs,
        document_rank(),
        as_scratch_table(duplicates).hint("shuffle_hash"),
        remove_duplicates,
    )
