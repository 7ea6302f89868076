"""Weighted word shingles, their ProbMinHash sketches (Ertl, IEEE TKDE 2022), and exact similarity.

The sketches estimate the probability Jaccard index of Moulton and Jiang (ICDM 2018): the sum, over shared
shingles i, of 1 / sum over all j of max(xj / xi, yj / yi). With equal weights it is the ordinary Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from drivelake.llm.buffers import (
    TextBuffer,
    sizes_to_offsets,
    splitmix64,
    count_hashes_per_owner,
    expand_runs,
    hash_ngrams,
)

_ARRIVAL_BATCH_SIZE = 1 << 18


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts: hashes and weights concatenated by text, and the count per text."""

    hashes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def extract_weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Extract word n-grams, with ASCII letters lower-cased, each weighted by 1 + log(count).

    A text with fewer than ``shingle_words`` words, including an empty one, yields a single shingle.
    """
    buffer = TextBuffer(texts, fold_case=True)
    starts, stops, text_indices = buffer.words()
    word_counts = buffer.count(text_indices)
    pad_text_indices = np.repeat(
        np.arange(len(buffer)), np.maximum(shingle_words - word_counts, 0)
    )
    pad_positions = sizes_to_offsets(word_counts)[pad_text_indices + 1]
    text_indices = np.insert(text_indices, pad_positions, pad_text_indices)
    hashes, ngram_starts = hash_ngrams(
        np.insert(buffer.hashes(starts, stops), pad_positions, 0),
        text_indices,
        shingle_words,
    )
    is_first, counts = count_hashes_per_owner(hashes, text_indices[ngram_starts])
    return Shingles(
        hashes[is_first],
        1 + np.log(counts[is_first]),
        buffer.count(text_indices[ngram_starts[is_first]]),
    )


def generate_arrivals(
    hashes: np.ndarray, arrival_indices: np.ndarray, num_registers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit-rate interarrival time, target register and fingerprint byte for each shingle and arrival."""
    bits = splitmix64(hashes[:, None] ^ splitmix64(arrival_indices.astype(np.uint64)))
    interarrival_times = -np.log(
        ((bits >> np.uint64(32)).view(np.int64) + 0.5) / (1 << 32)
    )
    target_registers = (
        (bits >> np.uint64(8)).view(np.int64) & 0xFFFFFF
    ) * num_registers >> 24
    return interarrival_times, target_registers, bits.astype(np.uint8)


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one row of bytes per text. The fraction of registers in which two rows agree estimates their similarity.

    Each shingle is a Poisson process with its weight as the rate. Arrivals go to random registers, and each
    register keeps the fingerprint of its earliest arrival. A shingle stops once its arrival time passes the
    latest time in its text's registers, so in a long text most shingles need only one or two draws.
    """
    num_texts = len(shingles.sizes)
    min_times = np.full(num_texts * num_registers, np.inf)
    sketches = np.zeros(num_texts * num_registers, np.uint8)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = np.repeat(np.arange(num_texts), shingles.sizes)
    last_elapsed = np.zeros(len(hashes))
    total_draws = 0
    while len(hashes):
        num_draws = 1 + min(total_draws // 2, _ARRIVAL_BATCH_SIZE // len(hashes))
        interarrival_times, target_registers, fingerprints = generate_arrivals(
            hashes, np.arange(total_draws, total_draws + num_draws), num_registers
        )
        interarrival_times[:, 0] += last_elapsed
        elapsed = (
            np.cumsum(interarrival_times, axis=1)
            if num_draws > 1
            else interarrival_times
        )
        arrival_times = elapsed / weights[:, None]
        flat_indices = target_registers + (text_indices * num_registers)[:, None]
        np.minimum.at(min_times, flat_indices.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[flat_indices]
        sketches[flat_indices[is_earliest]] = fingerprints[is_earliest]
        active = np.flatnonzero(
            arrival_times[:, -1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_elapsed = elapsed[active, -1]
        total_draws += num_draws
    return sketches.reshape(num_texts, num_registers)


class ExactSimilarity:
    """Computes the exact probability Jaccard index between one text and many others from the same batch."""

    def __init__(self, shingles: Shingles):
        unique_hashes, self._codes = np.unique(shingles.hashes, return_inverse=True)
        self._weights = shingles.weights
        self._sizes = shingles.sizes
        self._offsets = sizes_to_offsets(shingles.sizes)
        self._totals = np.add.reduceat(self._weights, self._offsets[:-1])
        self._spread = np.zeros(len(unique_hashes))

    def __call__(self, text: int, others: np.ndarray) -> np.ndarray:
        text_slice = slice(self._offsets[text], self._offsets[text + 1])
        pair_indices, positions = expand_runs(self._sizes[others])
        entries = self._offsets[others][pair_indices] + positions
        self._spread[self._codes[text_slice]] = self._weights[text_slice]
        x = self._spread[self._codes[entries]]
        self._spread[self._codes[text_slice]] = 0
        shared = np.flatnonzero(x)
        x = x[shared]
        y = self._weights[entries[shared]]
        pair_indices = pair_indices[shared]
        # When sorted by x / y, the maximum is the y term up to and including shingle i, and the x term after it.
        order = np.lexsort((x / y, pair_indices))
        x, y = x[order], y[order]
        pair_offsets = sizes_to_offsets(
            np.bincount(pair_indices, minlength=len(others))
        )
        x_cumsum = np.append(0, np.cumsum(x))
        y_cumsum = np.append(0, np.cumsum(y))
        x_mass = self._totals[text] - (
            x_cumsum[1:] - x_cumsum[pair_offsets[:-1]][pair_indices]
        )
        y_mass = (self._totals[others] - y_cumsum[pair_offsets[1:]])[
            pair_indices
        ] + y_cumsum[1:]
        return np.bincount(pair_indices, 1 / (x_mass / x + y_mass / y), len(others))
