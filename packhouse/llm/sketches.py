"""Compute shingle sets and similarity sketches for texts.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). The probability that two sketches match
at a coordinate equals the Jaccard similarity of their sets. The number of matches satisfies the same Chernoff bounds
as independent MinHashes, but a large set only needs to be hashed once or twice.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

from packhouse.llm.text_arrays import NON_SPACE, mix64, sorted_distinct, tokenize

EMPTY_SENTINEL = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, and a blank text yields none.
    """
    words = tokenize([text.lower() for text in texts], NON_SPACE)
    shingle_sets = [
        sorted_distinct(shingles) for shingles in words.grams(*range(width)).by_text()
    ]
    word_counts = words.counts()
    for text_index in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        shingle_sets[text_index] = np.array(
            [xxhash.xxh3_64_intdigest(b" ".join(texts[text_index].lower().split()))],
            np.uint64,
        )
    return shingle_sets


def sketch(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return one sketch of ``size`` coordinates per set. Only an empty set's sketch contains `EMPTY_SENTINEL`.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from the first round
    that hit it. A set is skipped once all its bins are filled. After ``size`` random rounds, each remaining round
    assigns all elements to the next bin in sequence, which guarantees that every bin is filled.
    """
    sketches = np.full((len(sets), size), EMPTY_SENTINEL)
    set_sizes = np.array([len(elements) for elements in sets])
    unfilled = np.flatnonzero(set_sizes)
    elements = np.concatenate(sets)
    for round_index, seed in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            ((hashes & 0xFFFFFF) * size >> 24).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = hashes >> _ROUND_BITS | np.uint64(round_index << 64 - _ROUND_BITS)
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * size, set_sizes[unfilled]) + bins,
            values,
        )
        has_empty_bins = (sketches[unfilled] == EMPTY_SENTINEL).any(axis=1)
        if not has_empty_bins.all():
            elements, unfilled = (
                elements[np.repeat(has_empty_bins, set_sizes[unfilled])],
                unfilled[has_empty_bins],
            )
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band of adjacent coordinates. Equal keys indicate the same band and values."""
    positional_hashes = mix64(
        sketches + mix64(np.arange(sketches.shape[1], dtype=np.uint64))
    )
    return (
        positional_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)
    )
