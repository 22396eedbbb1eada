"""Score toxicity with a sparse logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-Proximal, following McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Features
are binary n-gram indicators, so a few insults contribute as much in a long text as in a short one. Every training
n-gram maps to a coordinate, and feature selection is left entirely to the L1 penalty. Examples are checkpointed and
streamed to the driver, which holds only one partition and a fixed-size state table regardless of text length.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.llm.frames import column, map_texts, text_or_empty
from packhouse.llm.sampling import sample_labelled_documents
from packhouse.llm.text_arrays import build_byte_class_table, sorted_distinct, tokenize

# Each call starts a new pass over the same examples, as (distinct n-gram hashes, label) pairs.
Examples = Callable[[], Iterable[tuple[np.ndarray, int]]]

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
# Unigrams, bigrams and bigrams that skip one word.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Approximate source text size of each partition of examples fetched by the driver.
_PIECE_BYTES = 4 << 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters.

    Each coordinate has learning rate ``alpha / (beta + grad_norm)`` and L1 penalty ``l1 + l1_per_noise * grad_norm``,
    where ``grad_norm`` is the square root of its sum of squared gradients. A common word therefore needs more evidence
    than a rare insult. ``monotone`` constrains weights to be non-negative, so benign words cannot offset an insult.
    """

    alpha: float = 6.0
    beta: float = 6.0
    l1: float = 0.1
    l1_per_noise: float = 4.0
    l2: float = 0.01
    epochs: int = 12
    monotone: bool = True
    coordinate_bits: int = 24

    def coordinates(self, grams: np.ndarray) -> np.ndarray:
        """Map each n-gram hash to its coordinate in the hashed feature space."""
        return grams & ((1 << self.coordinate_bits) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: the sorted full hashes of n-grams with non-zero weight, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 10_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` full documents labelled 0 or 1 in ``labels``.

    Examples are deduplicated by text and label. The sample is class-balanced, and the intercept is corrected to the
    toxic class prior among distinct texts. Null and other labels are ignored. If either class has no examples, the
    result is an intercept-only model that predicts the smoothed prior, which is 1/3 when there are no labels.
    """
    marks = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    deduplicated_labels = _deduplicate_examples(marks.filter("label IN (0, 1)"), texts)
    sample = sample_labelled_documents(
        texts,
        deduplicated_labels,
        max_rows=max_examples,
        id_col="id",
        text_col="text",
        label_col="label",
    )
    label_counts = Counter(sample.label_counts)
    prior_log_odds = math.log((label_counts[1] + 1) / (label_counts[0] + 2))
    sample_counts = Counter(dict(sample.rows.groupBy("label").count().collect()))
    if not sample_counts[0] or not sample_counts[1]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior_log_odds)

    examples = _materialize_examples(sample.rows)
    coordinates, weights, intercept = fit_ftrl(examples, ftrl)
    features = _find_majority_ngrams(examples, coordinates, ftrl)
    order = np.argsort(features)
    return ToxicityModel(
        features[order],
        weights[order],
        intercept + prior_log_odds - math.log(sample_counts[1] / sample_counts[0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text and a ``predicted`` label (1 if score >= 0.5), with no shuffle.

    Null or empty text is scored using only the intercept. Rows are scored independently, so duplicates are preserved
    with identical results and empty input gives empty output. Existing ``score`` and ``predicted`` columns are
    overwritten; all other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> dict:
        local_model = broadcast_model.value
        margins = [
            local_model.weights[_find(grams, local_model.features)[1]].sum()
            for grams in _extract_ngram_sets(texts)
        ]
        return {
            "score": [_sigmoid(margin + local_model.intercept) for margin in margins]
        }

    return map_texts(docs, text_col, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def fit_ftrl(
    examples: Examples, ftrl: FtrlConfig
) -> tuple[np.ndarray, np.ndarray, float]:
    """Train with FTRL-Proximal and return the coordinates with non-zero weight, their weights and the intercept."""
    # One row per coordinate: z (summed gradients minus proximal terms) and grad_norm. The last row is the intercept.
    state = np.zeros(((1 << ftrl.coordinate_bits) + 1, 2), np.float32)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        penalty = ftrl.l1 + ftrl.l1_per_noise * grad_norm
        soft_thresholded = np.clip(z, -penalty, None if ftrl.monotone else penalty) - z
        soft_thresholded[-1] = -z[-1]
        return soft_thresholded / ((ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.epochs):
        for grams, label in examples():
            indices = np.append(ftrl.coordinates(grams), -1)
            z, grad_norm = state.take(indices, axis=0).T
            weights = compute_weights(z, grad_norm)
            gradient = _sigmoid(weights.sum()) - int(label)
            new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            state[indices, 0], state[indices, 1] = (
                z + gradient - (new_grad_norm - grad_norm) / ftrl.alpha * weights,
                new_grad_norm,
            )

    indices = np.append(
        np.flatnonzero((state[:-1, 0] < -ftrl.l1) | (state[:-1, 0] > ftrl.l1)), -1
    )
    weights = compute_weights(*state[indices].T).astype(np.float64)
    nonzero = np.flatnonzero(weights[:-1])
    return indices[nonzero], weights[nonzero], float(weights[-1])


def _materialize_examples(sample: DataFrame) -> Examples:
    """Checkpoint the sample's n-grams and return a callable that streams them one partition at a time.

    Examples are sorted by their random ``draw`` so that the labels are interleaved.
    """
    n_partitions = (
        1 + sample.agg(F.sum(F.octet_length("text"))).first()[0] // _PIECE_BYTES
    )
    sorted_sample = sample.repartitionByRange(
        n_partitions, "draw", "label"
    ).sortWithinPartitions("draw", "label")

    def featurize_batch(texts: list[bytes]) -> dict:
        return {"grams": [grams.tobytes() for grams in _extract_ngram_sets(texts)]}

    examples_df = checkpoint(
        map_texts(sorted_sample, "text", featurize_batch, "grams binary").select(
            "grams", "label"
        )
    )
    return lambda: (
        (np.frombuffer(grams, np.int64), label)
        for grams, label in examples_df.toLocalIterator()
    )


def _find_majority_ngrams(
    examples: Examples, coordinates: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Return the majority n-gram for each coordinate, using the Boyer-Moore majority vote algorithm.

    The model stores that n-gram's full hash. Matching on coordinates alone would cause hash collisions between long
    benign texts and high-weight features.
    """
    candidates = np.zeros(len(coordinates), np.int64)
    votes = np.zeros(len(coordinates), np.int64)
    for grams, _ in examples():
        matches, positions = _find(ftrl.coordinates(grams), coordinates)
        candidates[positions] = np.where(
            votes[positions] == 0, grams[matches], candidates[positions]
        )
        votes[positions] += np.where(candidates[positions] == grams[matches], 1, -1)
    return candidates


def _extract_ngram_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each lowercased text."""
    words = tokenize(
        [text.decode(errors="replace").lower().encode() for text in texts], _WORD_BYTES
    )
    grams_by_type = [words.grams(*offsets).by_text() for offsets in _NGRAM_OFFSETS]
    return [
        sorted_distinct(np.concatenate(grams).view(np.int64))
        for grams in zip(*grams_by_type)
    ]


def _find(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` present in ``sorted_array`` and their positions in that array."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    matches = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


def _deduplicate_examples(marks: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the minimum id per label and text so that duplicates do not count towards the sample limit.

    Texts are compared by hash to avoid shuffling them.
    """
    digests = texts.select("id", F.xxhash64(text_or_empty("text")).alias("digest"))
    digests_by_id = digests.groupBy("id").agg(
        F.sort_array(F.collect_set("digest")).alias("content")
    )
    deduplicated = (
        marks.join(digests_by_id, "id")
        .groupBy("content", "label")
        .agg(F.min("id").alias("id"))
    )
    return checkpoint(deduplicated.select("id", "label"))


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
