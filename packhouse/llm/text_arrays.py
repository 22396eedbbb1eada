"""Tokenize batches of texts into words and word n-grams, stored as NumPy arrays of 64-bit hashes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (n for n, pattern in indexed_patterns if re.match(pattern, bytes([byte]))),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_class_table(rb"\S")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `numpy.unique` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Tokens:
    """Token hashes in text order, with the index of each token's source text in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def grams(self, *offsets: int) -> "Tokens":
        """Hash the n-grams given by ascending token offsets, e.g. ``0, 1`` for bigrams or ``0, 2`` for skip-grams."""
        starts = self.window_starts(offsets[-1] + 1)
        combined = np.full(
            len(starts), sum(1 << offset for offset in offsets), np.uint64
        )
        for offset in offsets:
            combined = combined * _ODD_MULTIPLIER + self.hashes[offset:][starts]
        return Tokens(mix64(combined), self.owners[starts], self.n_texts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-token windows that do not cross a text boundary."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self._bounds())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.owners, values, self.n_texts)

    def by_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, self._bounds()[1:-1])

    def _bounds(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))


def tokenize(texts: Sequence[bytes], class_table: bytes) -> Tokens:
    """Hash each maximal run of same-class bytes. Class 0 marks delimiters and must include the line feed."""
    buffer = b"\n".join([b"", *texts, b"\n" * 8])
    byte_classes = np.frombuffer(buffer.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return Tokens(_hash_spans(buffer, starts, ends), text_indices, len(texts))


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by splitting it into 8-byte chunks, mixing each with its position and summing the results."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_ends = np.cumsum(n_chunks)
    span_indices = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = (starts - 8 * (chunk_ends - n_chunks))[
        span_indices
    ] + 8 * np.arange(len(span_indices))
    remaining_bytes = (ends[span_indices] - chunk_offsets).astype(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining_bytes))
    return np.diff(prefix_sums[chunk_ends - 1], prepend=np.uint64(0))
