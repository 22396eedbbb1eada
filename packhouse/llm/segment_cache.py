"""Cache tokenizer output per text segment so that frequent words are tokenized only once."""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Larger batches have a higher share of repeated words for Arrow's dictionary encoding to deduplicate.
TEXT_BYTES_PER_BATCH = 4 << 20

_SEGMENTS_PER_BATCH = 2_048
_BYTES_PER_SLOT = 10


def configure_tokenizer_threads() -> None:
    """Set the tokenizers library's thread count to this task's ``spark.task.cpus``."""
    if (task_context := TaskContext.get()) is not None:
        os.environ["RAYON_NUM_THREADS"] = str(task_context.cpus())
        os.environ["TOKENIZERS_PARALLELISM"] = str(task_context.cpus() > 1).lower()


class SegmentCache:
    """Memory-bounded cache of ``encode`` results per segment. The memory limit never affects the output.

    Segments and encodings are stored in two Arrow arrays, using a quarter of the memory of a dict. Each hash table
    slot points to the entry most recently hashed to it. Lookups compare the stored segment to rule out collisions.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], max_bytes: int = 48 << 20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._slots = np.zeros(max_bytes // _BYTES_PER_SLOT, np.int32)
        # Unused slots point to this sentinel entry at index 0.
        self._segments = pa.array([b""], pa.binary())
        self._encodings = pa.array(list(encode([""])), pa.binary())

    def encode(self, texts: pa.ListArray) -> list[bytes]:
        """Return the concatenated segment encodings of each text, given as a list of UTF-8 segments."""
        while self._segments.nbytes + self._encodings.nbytes > self._max_bytes:
            self._forget_newest_quarter()
        segments = texts.flatten().cast(pa.binary()).dictionary_encode()
        entry_indices = self._entries_of(segments.dictionary)
        encodings = self._encodings.take(entry_indices).take(segments.indices)
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, encodings), b""
        ).to_pylist()
        pa.default_memory_pool().release_unused()
        return encoded_texts

    def _entries_of(self, distinct_segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and inserting any cache misses."""
        values = distinct_segments.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, values), np.int64, len(values)) % len(self._slots)
        entry_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(
                self._segments.take(entry_indices), distinct_segments
            ).to_numpy(zero_copy_only=False)
        )

        new_encodings = []
        for start in range(0, len(misses), _SEGMENTS_PER_BATCH):
            batch = values[misses[start : start + _SEGMENTS_PER_BATCH]]
            new_encodings += self._encode(
                [segment.decode(errors="replace") for segment in batch]
            )
        entry_indices[misses] = len(self._segments) + np.arange(len(misses))
        self._encodings = pa.concat_arrays(
            [self._encodings, pa.array(new_encodings, pa.binary())]
        )
        self._segments = pa.concat_arrays(
            [self._segments, distinct_segments.take(misses)]
        )
        self._slots[slots[misses]] = entry_indices[misses]
        return entry_indices

    def _forget_newest_quarter(self) -> None:
        """Evict the newest 25% of entries. Frequent words appear early, so these are the least likely to be reused."""
        n_retained = len(self._segments) * 3 // 4
        self._slots[self._slots >= n_retained] = 0
        self._segments, self._encodings = (
            self._segments[:n_retained],
            self._encodings[:n_retained],
        )
