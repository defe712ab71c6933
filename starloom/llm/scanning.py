"""Scan batches of texts as code point arrays, so tasks can tokenize and hash words without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Longer texts are split into pieces to bound the size of a task's arrays.
PIECE_CHARS = 1 << 16

_BMP_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Chunk:
    """Concatenated text pieces, each followed by a newline.

    For each piece, ``starts`` holds its offset in the chunk, ``rows`` the row index of its source text, and
    ``offsets`` its offset in that text.
    """

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def pieces_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the piece containing each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


class Scanner:
    """Code point lookup tables and span hashing. All characters outside the Unicode BMP map to one symbol."""

    def __init__(self) -> None:
        characters = np.arange(_BMP_SIZE, dtype=np.uint32).view("U1")
        self.lower = (
            np.strings.lower(characters).astype("U1").view(np.uint32).astype(np.uint64)
        )
        self.is_alphanumeric = np.strings.isalnum(characters)
        self.is_space = np.strings.isspace(characters)
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(2 * PIECE_CHARS + 2, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def running_hashes(self, chunk: Chunk) -> np.ndarray:
        """Compute the polynomial hash of every prefix of the lowercased chunk, for use with :meth:`span_hashes`."""
        prefix_hashes = np.zeros(len(chunk.codes) + 1, np.uint64)
        np.cumsum(
            self.lower[chunk.codes] * self._powers[: len(chunk.codes)],
            out=prefix_hashes[1:],
        )
        return prefix_hashes

    def span_hashes(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent content hash for each span."""
        return mix_hashes(
            (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverse_powers[starts]
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash so that every input bit affects the high bits."""
    return (hashes ^ hashes >> 31) * _HASH_MIX_MULTIPLIER


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def group_by_text(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group values into one list per text. ``row_indices`` maps each value to its text and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_texts + 1)), values
    )


def iter_chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Yield all text in chunks shorter than twice :data:`PIECE_CHARS`. Null and empty texts produce no pieces."""
    buffer, size = [], 0
    for row_index, text in enumerate(texts):
        for offset, piece in _split_text(text.as_py() or ""):
            buffer.append((piece, size, row_index, offset))
            size += len(piece) + 1
            if size >= PIECE_CHARS:
                yield _build_chunk(buffer)
                buffer, size = [], 0
    if buffer:
        yield _build_chunk(buffer)


def _split_text(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, piece) pairs, preferring to split at line, then sentence, then word boundaries."""
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text):
            split_points = (
                text.rfind(separator, start + PIECE_CHARS // 2, end) + 1
                for separator in ("\n", ". ", " ")
            )
            end = next(filter(None, split_points), end)
        yield start, text[start:end]
        start = end


def _build_chunk(buffer: list[tuple[str, int, int, int]]) -> Chunk:
    pieces, *locations = zip(*buffer)
    code_points = np.frombuffer("\n".join([*pieces, ""]).encode("utf-32-le"), "<u4")
    return Chunk(
        np.minimum(code_points, _BMP_SIZE - 1).astype(np.intp),
        *map(np.array, locations),
    )
