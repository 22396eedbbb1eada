"""Quality filters based on repetition counts and a likelihood ratio between trusted text and the raw corpus.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): two
multinomials over hashed unigrams and bigrams. Here it is normalised by document length and compared with a fixed
threshold, so filtering is deterministic across runs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.llm.frames import (
    map_texts,
    prepare_workers,
    text_or_empty,
    iter_text_slices,
)
from packhouse.llm.text_arrays import (
    NON_SPACE,
    Tokens,
    build_byte_class_table,
    mix64,
    tokenize,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Tokenise punctuation runs separately and preserve case, since both help distinguish low-quality text from prose.
_WORDS_AND_PUNCTUATION = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    *,
    text_col: str = "text",
    n_buckets: int = 1 << 16,
    smoothing: float = 5.0
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``trusted_df`` to its probability in ``corpus_df``.

    All n-grams in both DataFrames are counted. Corpus counts are scaled to the trusted total and ``smoothing`` is added
    to both, so a bucket that is rare in both has a log ratio near 0. Returns all zeros if either input has no words.
    """
    target, raw = (
        _count_buckets(docs, text_col, n_buckets) for docs in (trusted_df, corpus_df)
    )
    if not target.any() or not raw.any():
        return np.zeros(n_buckets)
    return np.log(target + smoothing) - np.log(
        raw * (target.sum() / raw.sum()) + smoothing
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    text_col: str = "text",
    min_log_ratio: float = -0.4
) -> DataFrame:
    """Add full-text metrics, the mean ``log_ratio`` per n-gram, ``base_failed`` and ``kept``, without a shuffle.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    any repeated trigram). ``base_failed`` flags documents with fewer than `MIN_WORDS` words or more than
    `MAX_REPEAT_PERCENT` percent repeated words. ``kept`` flags the remaining documents that reach ``min_log_ratio``.

    Null or empty text scores 0 on every metric and fails. Rows are scored independently, so duplicates are retained
    with identical results and empty input yields empty output. Other columns are preserved unless an output column
    has the same name.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: list[bytes]) -> dict:
        words = tokenize(texts, NON_SPACE)
        return {
            "n_words": words.counts(),
            "word_chars": [
                len(text.translate(None, _NOT_WORD_CHARS)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_repeated_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_words(words),
            "log_ratio": _mean_log_ratios(texts, log_ratios_bc.value),
        }

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
    }
    return map_texts(docs, text_col, compute_metrics, _METRICS_SCHEMA).withColumns(
        flag_cols
    )


def _ngrams(texts: Sequence[bytes]) -> tuple[Tokens, Tokens]:
    tokens = tokenize(texts, _WORDS_AND_PUNCTUATION)
    return tokens, tokens.grams(0, 1)


def _buckets(grams: Tokens, n_buckets: int) -> np.ndarray:
    return ((grams.hashes >> 32) * n_buckets >> 32).view(np.int64)


def _count_buckets(docs: DataFrame, text_col: str, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task pre-aggregates, shuffling at most ``n_buckets`` rows even under skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch.column(0)):
                for grams in _ngrams(texts):
                    np.add.at(counts, _buckets(grams, n_buckets), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    prepare_workers(docs.sparkSession)
    partial_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _mean_log_ratios(texts: Sequence[bytes], log_ratios: np.ndarray) -> np.ndarray:
    ngrams_by_order = _ngrams(texts)
    total = sum(
        grams.sums(log_ratios[_buckets(grams, len(log_ratios))])
        for grams in ngrams_by_order
    )
    return total / np.maximum(sum(grams.counts() for grams in ngrams_by_order), 1)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens) -> np.ndarray:
    windows = words.grams(*range(_REPEAT_WINDOW))
    keys = windows.hashes ^ mix64(windows.owners.astype(np.uint64))
    sort_order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    starts = words.window_starts(_REPEAT_WINDOW)[
        sort_order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_repeated], minlength=words.n_texts)
