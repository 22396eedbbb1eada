"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Held-out documents are used
to calibrate two things: confidence as a function of text length, and the fraction of out-of-vocabulary subwords
allowed in a text in a known language.
"""

import functools
import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.frames import column, map_texts
from packhouse.llm.sampling import sample_labelled_documents

UNDETERMINED = "und"

_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each document's full text is augmented with excerpts of these lengths, so the model learns to classify short texts.
_EXCERPT_CHARS = (6, 16, 48)
_CALIBRATE_EVERY = 5
_DOCUMENTS_AT_ONCE = 200
_SUBWORDS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per hash bucket (zero if unseen) and one row of output weights per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_familiarity: float = 0.0

    @functools.cached_property
    def seen(self) -> np.ndarray:
        """Boolean mask of the buckets seen in training."""
        return self.embeddings.any(axis=1)

    def probabilities(self, subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language. Requires at least one subword."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(subwords), _SUBWORDS_PER_BATCH):
            vectors = self.embeddings.take(
                subwords[start : start + _SUBWORDS_PER_BATCH], axis=0
            )
            embedding_sum += np.ones(len(vectors), np.float32) @ vectors
        return _softmax(
            self.output
            @ embedding_sum
            * self.sharpness
            * len(subwords) ** (self.length_power - 1)
        )


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    n_subwords: int
    language: int


def train_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 3_000,
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 4.0,
) -> LanguageModel:
    """Fit and calibrate the model on at most ``max_examples`` full documents, roughly balanced across languages.

    Executors convert documents to subword counts, so an example's size is bounded by the number of hash buckets. Rows
    with a null id, a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    input_cols = {
        "id": column(id_col),
        "text": column(text_col),
        "label": column(label_col).cast("string"),
    }
    labelled_docs = docs.select(
        *(expr.alias(name) for name, expr in input_cols.items())
    )
    sample = sample_labelled_documents(
        labelled_docs,
        labelled_docs,
        max_rows=max_examples,
        id_col="id",
        text_col="text",
        label_col="label",
    )
    subword_counts = map_texts(
        sample.rows, "text", _count_subwords, "views array<binary>"
    ).filter(F.size("views") > 0)
    # Fetch small partitions one at a time and keep only the unpacked counts, so the driver never holds two copies.
    partitioned = subword_counts.select("label", "draw", "views").repartition(
        math.ceil(max_examples / _DOCUMENTS_AT_ONCE) or 1
    )
    counts_by_label = defaultdict(dict)
    for label, sample_key, packed_counts in partitioned.toLocalIterator():
        counts_by_label[label][sample_key] = [
            _unpack_counts(packed) for packed in packed_counts
        ]

    languages = tuple(sorted(counts_by_label))
    training_docs, calibration_docs = [], []
    for language_index, name in enumerate(languages):
        for doc_no, sample_key in enumerate(sorted(counts_by_label[name]), 1):
            doc_examples = [
                _Example(*counts, language_index)
                for counts in counts_by_label[name][sample_key]
            ]
            (training_docs if doc_no % _CALIBRATE_EVERY else calibration_docs).append(
                doc_examples
            )

    examples = list(itertools.chain.from_iterable(training_docs))
    model = LanguageModel(
        languages,
        *_train_sgd(examples, len(languages), dimensions, epochs, learning_rate),
    )
    return _calibrate(model, calibration_docs) if calibration_docs else model


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_confidence: float = 0.4,
) -> DataFrame:
    """Classify each full text, adding the predicted language ``lang_pred``, its probability ``score`` and ``accepted``.

    A text is rejected if the probability is below ``min_confidence``, or if too few of its subwords were seen in
    training, as with an unseen script. By default, an even mix of two known languages is accepted. A text that is null
    or has no letters is `UNDETERMINED`, scores 0 and is rejected, as is every text if the model has no languages.
    Ties go to the language that sorts first.

    No shuffle is needed. Rows are scored independently, so duplicates are kept and get identical results, and empty
    input gives empty output. Other columns are preserved unless an output column of the same name overwrites them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: bytes) -> tuple[str, float, bool]:
        local_model = broadcast_model.value
        subwords = _hash_subwords(text.decode(errors="replace"))
        if not local_model.languages or not len(subwords):
            return UNDETERMINED, 0.0, False
        probabilities = local_model.probabilities(subwords)
        score = float(probabilities.max())
        has_vocab_coverage = np.count_nonzero(
            local_model.seen.take(subwords)
        ) >= local_model.min_familiarity * len(subwords)
        return (
            local_model.languages[probabilities.argmax()],
            score,
            bool(has_vocab_coverage and score >= min_confidence),
        )

    def predict_batch(texts: list[bytes]) -> dict:
        return dict(zip(("lang_pred", "score", "accepted"), zip(*map(predict, texts))))

    return map_texts(
        docs,
        text_col,
        predict_batch,
        "lang_pred string, score double, accepted boolean",
    )


@functools.cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of each word's character 2- to 4-grams, counting both word boundaries as characters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _letter_mask().take(code_points)
    symbols = code_points * is_letter + np.uint32(1)
    within_word_masks = (
        is_letter[:-1] | is_letter[1:],
        is_letter[1:-1],
        is_letter[1:-2] & is_letter[2:-1],
    )
    hashes = symbols * _HASH_MULTIPLIER
    subword_hashes = []
    for offset, mask in enumerate(within_word_masks, 1):
        hashes = (hashes[:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER
        subword_hashes.append(hashes[mask])
    return (np.concatenate(subword_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_subwords(texts: list[bytes]) -> dict:
    """Count subwords in each text and then its excerpts, packing the distinct buckets, then their counts, as uint32."""

    def featurize(raw: bytes) -> list[bytes]:
        text = raw.decode(errors="replace")
        rng = np.random.default_rng(zlib.crc32(raw))
        excerpt_spans = [
            (rng.integers(len(text) - size), size)
            for size in _EXCERPT_CHARS
            if size < len(text)
        ]
        bucket_arrays = map(
            _hash_subwords,
            [text, *(text[start : start + size] for start, size in excerpt_spans)],
        )
        return [
            np.array(np.unique(buckets, return_counts=True), np.uint32).tobytes()
            for buckets in bucket_arrays
            if len(buckets)
        ]

    return {"views": [featurize(text) for text in texts]}


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the buckets, their relative frequencies and the subword count, without retaining the input buffer."""
    buckets, counts = np.frombuffer(packed, np.uint32).reshape(2, -1)
    return buckets.copy(), (counts / counts.sum()).astype(np.float32), int(counts.sum())


def _train_sgd(
    examples: Sequence[_Example],
    n_languages: int,
    dimensions: int,
    epochs: int,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(size=(n_languages, dimensions)).astype(np.float32)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices):
        buckets, frequencies, _, language_index = examples[index]
        step_size = learning_rate * (1 - step / len(shuffled_indices))
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(output_weights @ mean_embedding)
        error[language_index] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, step_size * (error @ output_weights)
        )
        # Every example updates the output weights but only a few embeddings, so the output weights take smaller steps.
        output_weights -= np.outer(error, mean_embedding) * (step_size / 100)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, calibration_docs: Sequence[Sequence[_Example]]
) -> LanguageModel:
    """Grid-search the length-dependent logit scaling on held-out examples, and set the minimum vocabulary coverage."""
    examples = list(itertools.chain.from_iterable(calibration_docs))
    logits = np.array(
        [
            model.output @ (example.shares @ model.embeddings[example.buckets])
            for example in examples
        ]
    )
    lengths = np.array([[example.n_subwords] for example in examples])
    # Smooth the targets as in Platt scaling, or perfectly classified examples would increase the scale without bound.
    smoothing = 1 / (len(examples) + 2)
    targets = np.eye(len(model.languages))[[example.language for example in examples]]
    targets = targets * (1 - smoothing) + smoothing / len(model.languages)

    def loss(scaling: tuple[float, float]) -> float:
        logit_scale, length_power = scaling
        return -(
            targets
            * np.log(_softmax(logits * logit_scale * lengths**length_power) + 1e-300)
        ).sum()

    logit_scale, length_power = min(
        itertools.product(np.geomspace(0.02, 8, 40), np.linspace(0, 0.5, 6)), key=loss
    )
    # Use the midpoint of the median coverage of known-language texts and the coverage from hash collisions alone.
    median_coverage = np.median(
        [
            full_example.shares @ model.seen[full_example.buckets]
            for full_example, *_ in calibration_docs
        ]
    )
    min_coverage = float(median_coverage + model.seen.mean()) / 2
    return replace(
        model,
        sharpness=float(logit_scale),
        length_power=float(length_power),
        min_familiarity=min_coverage,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
