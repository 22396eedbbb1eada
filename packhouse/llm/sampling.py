"""Bounded, class-balanced sampling of labelled documents for classifier training."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.llm.frames import column, text_or_empty


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``draw, label, text`` rows with untruncated text, and the label counts of the full table."""

    rows: DataFrame
    label_counts: Mapping[Hashable, int]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str
) -> LabelledSample:
    """Sample at most ``max_rows`` labelled documents by id hash, approximately balanced across labels.

    Ids are sampled first, so only the sampled texts are shuffled. The result is independent of partitioning.
    Null ids and labels are skipped, and an id with multiple texts is deduplicated to the lexicographically largest.
    """
    sample_df, counts = sample_labels(
        labels, max_rows=max_rows, id_col=id_col, label_col=label_col
    )
    df = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(F.broadcast(sample_df), "id")
    return LabelledSample(
        checkpoint(df.groupBy("draw", "label").agg(F.max("text").alias("text"))), counts
    )


def sample_labels(
    labels: DataFrame, *, max_rows: int, id_col: str, label_col: str
) -> tuple[DataFrame, Mapping[Hashable, int]]:
    """Return up to ``max_rows`` ``id, label, draw`` rows for `sample_labelled_documents`, and full-table label counts."""
    labelled_df = labels.select(
        column(id_col).alias("id"), column(label_col).alias("label")
    ).dropna()
    top_labels_df = (
        labelled_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
    )
    counts = dict(top_labels_df.collect())
    rates = [
        F.lit(value)
        for label, quota in _allocate_label_quotas(counts, max_rows)
        for value in (label, quota / counts[label])
    ]
    sampling_rate = F.create_map(*rates)[F.col("label")] if rates else F.lit(1.0)
    hashed_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53 / sampling_rate
    )
    return (
        hashed_df.filter("draw < 1")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows),
        counts,
    )


def _allocate_label_quotas(
    counts: Mapping[Hashable, int], row_budget: float
) -> list[tuple[Hashable, float]]:
    """Split the row budget evenly across labels, redistributing unused quota from rare labels to more frequent ones."""
    quotas = []
    for i, label in enumerate(sorted(counts, key=counts.get)):
        quota = min(counts[label], row_budget / (len(counts) - i))
        quotas.append((label, quota))
        row_budget -= quota
    return quotas
