"""Find all string pairs at edit distance 1 without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return all pairs ``id_a < id_b`` within a block whose texts differ by one insertion, deletion or substitution.

    ``df`` must have a unique ``id`` for each distinct ``text`` in a block. Join keys are built from the prefix
    and suffix around each character and each gap between characters. Barring hash collisions, two texts share a
    key only if they are one edit apart, so the join yields only true matches, even for common first names
    or large blocks.
    """
    text = F.col("text")
    split_pos = F.col("cut")
    n_skipped = F.col("skipped")
    keys = (
        df.withColumn("skipped", F.explode(F.lit([0, 1])))
        .filter(F.length(text) >= n_skipped)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text) - n_skipped)))
        .select(
            "id",
            n_skipped,
            F.xxhash64(
                *block_cols,
                F.left(text, split_pos),
                F.substr(text, split_pos + n_skipped + 1)
            ).alias("key"),
        )
    )
    deletion_keys = keys.filter(n_skipped == 1).select(
        "key", F.col("id").alias("other")
    )
    candidates = (
        keys.join(deletion_keys.hint("merge"), "key")
        .filter("id != other")
        .select(
            F.least("id", "other").alias("id_a"),
            F.greatest("id", "other").alias("id_b"),
        )
        .distinct()
    )

    # Verify each candidate against the original texts to rule out hash collisions.
    text_lookup = df.select("id", "text", F.struct(*block_cols))
    return (
        candidates.join(text_lookup.toDF("id_a", "text_a", "block_a"), "id_a")
        .join(text_lookup.toDF("id_b", "text_b", "block_b"), "id_b")
        .filter("block_a = block_b AND levenshtein(text_a, text_b, 1) = 1")
        .select("id_a", "id_b")
    )
