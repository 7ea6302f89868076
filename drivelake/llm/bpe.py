"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded on its own (Berglund and van der Merwe, NCMA 2023). Each prefix of a piece (pre-token) therefore
has exactly one valid last token: the one that ends there and is compatible with the last token of the
preceding prefix. A table of these tokens gives the encoding of every prefix. The table is built
incrementally, and an edit invalidates only the entries from the edit to the end of its piece.
"""

import base64
import math
import struct
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import regex

# GPT-2 pre-tokenization pattern. It splits text into pieces, which are encoded independently.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

# Just below the threshold at which a dict doubles its hash table.
_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_PREFIX_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ids (lower ids merge first), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Read a local rank file with one base64-encoded token and its id per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class BoundedCache(dict):
    """Memoizes a single-argument function. All entries are evicted when the cache is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class PrefixEncoder:
    """BPE encoder based on prefix tables, which store the last token of the prefix ending at each byte."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Releasing the GIL for every match would cost more than the match itself.
        self.split = partial(
            regex.compile(vocabulary.pattern).findall, concurrent=False
        )
        self._endings = {
            token[start:] for token in self.ranks for start in range(len(token))
        }
        self._history = BoundedCache(self._merge_history)
        self._compatible = BoundedCache(self._stay_apart)

    def _merge_history(self, rank: int) -> list[tuple[bytes, bytes, float]]:
        """Return the merge steps for a token's bytes as (first part, last part, rank of the next merge)."""
        parts = [bytes([value]) for value in self.tokens[rank]]
        steps = []
        while True:
            merge_ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            steps.append(
                (parts[0], parts[-1], min_rank := min(merge_ranks, default=math.inf))
            )
            if min_rank == math.inf:
                return steps
            i = merge_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, token_pair: tuple[int | None, int]) -> bool:
        """Check that two adjacent tokens are compatible: no merge crosses their boundary. The left may be None."""
        right_history = self._history[token_pair[1]]
        if right_history[-1][0] != self.tokens[token_pair[1]]:
            return False
        if token_pair[0] is None:
            return True
        left_history = self._history[token_pair[0]]
        left_step = 0
        right_step = 0
        while True:
            (_, left_part, left_rank), (right_part, _, right_rank) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self.ranks.get(left_part + right_part, math.inf)
            # On a rank tie, the leftmost pair merges first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def last_token(
        self, piece: bytes, stop: int, get_previous_token: Callable[[int], int]
    ) -> tuple[int, int]:
        """Return the start offset and id of the last token of ``piece[:stop]``, given those of shorter prefixes."""
        start = stop - 1
        while start and piece[start - 1 : stop] in self._endings:
            start -= 1
        while True:
            rank = self.ranks.get(piece[start:stop])
            if (
                rank is not None
                and self._compatible[get_previous_token(start) if start else None, rank]
            ):
                return start, rank
            start += 1

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover all of ``piece``."""
        for stop in range(len(table) + 1, len(piece) + 1):
            table.append(
                self.last_token(piece, stop, lambda start: table[start - 1])[1]
            )
        return table

    def read(self, table: Sequence[int], piece: bytes) -> list[int]:
        """Return a piece's token ids by backtracking through its table. A piece in the vocabulary is one token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, stop = [], len(piece)
        while stop:
            ids.append(table[stop - 1])
            stop -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _pieces(self, text: str) -> Iterator[tuple[int, bytes]]:
        offset = 0
        for piece in map(str.encode, self.split(text)):
            yield offset, piece
            offset += len(piece)

    def edit(
        self, text: str, table: list[int], start: int, stop: int, replacement: str
    ) -> tuple[str, list[int], list[int]]:
        """Replace ``text[start:stop]`` and return the new text, prefix table and token ids.

        A piece that starts at an existing piece boundary reuses the table entries of its unchanged prefix.
        """
        new_text = text[:start] + replacement + text[stop:]
        edit_start = len(text[:start].encode())
        edit_stop = edit_start + len(replacement.encode())
        size_delta = len(replacement.encode()) - len(text[start:stop].encode())
        old_sizes = {offset: len(piece) for offset, piece in self._pieces(text)}
        new_table, ids = [], []
        for offset, piece in self._pieces(new_text):
            old_offset, n_unchanged = (
                (offset - size_delta, len(piece))
                if offset >= edit_stop
                else (offset, edit_start - offset)
            )
            n_reusable = max(
                min(old_sizes.get(old_offset, 0), len(piece), n_unchanged), 0
            )
            entries = self.extend(table[old_offset : old_offset + n_reusable], piece)
            new_table += entries
            ids += self.read(entries, piece)
        return new_text, new_table, ids


class PrefixCache(dict):
    """A prefix table shared by all pieces in a task, since most new words extend a cached prefix.

    Maps bytes to token ids packed as little-endian 32-bit integers, so each value ends with its last token.
    As in :class:`BoundedCache`, all entries are evicted when the cache is full.
    """

    def __init__(self, encoder: PrefixEncoder):
        self._encoder = encoder
        # Tokens that are unreachable by merging can only match a whole piece. Most vocabularies have none.
        self._whole_only = {}

    def __missing__(self, prefix: bytes) -> bytes:
        if len(prefix) > _MAX_CACHED_PREFIX_BYTES:
            ids = self._encoder.read(self._encoder.extend([], prefix), prefix)
            return struct.pack(f"<{len(ids)}I", *ids)
        start, rank = self._encoder.last_token(
            prefix,
            len(prefix),
            lambda stop: int.from_bytes(self[prefix[:stop]][-ID_BYTES:], "little"),
        )
        packed_ids = (self[prefix[:start]] if start else b"") + rank.to_bytes(
            ID_BYTES, "little"
        )
        if start and prefix in self._encoder.ranks:
            self._whole_only[packed_ids] = self._encoder.ranks[prefix].to_bytes(
                ID_BYTES, "little"
            )
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[prefix] = packed_ids
        return packed_ids

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        pieces = list(map(self.__getitem__, map(str.encode, self._encoder.split(text))))
        return b"".join(
            map(self._whole_only.get, pieces, pieces) if self._whole_only else pieces
        )
