"""Segmentation of regular customers by k-means clustering of their purchase profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join, look_up
from packhouse.distributed.ordering import with_row_number, sort_and_checkpoint
from packhouse.functions.cells import evaluate_once

# k-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# The k-means cost never increases, so it always converges. It runs until no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-3
_UNLIMITED_ITERATIONS = 2**31 - 1
_PROFILES_PER_PARTITION = 10_000


def segment_customers(
    purchases: DataFrame, n_segments: int = 6, min_lines: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return each regular customer's segment and squared distance to its centroid, and the segment centroids.

    A profile is the L2-normalised vector of a customer's order line counts per product.
    """
    counts = checkpoint(
        purchases.filter("nome IS NOT NULL").groupBy("nome", "product").count()
    )
    products = checkpoint(
        with_row_number(
            sort_and_checkpoint(counts.select("product").distinct(), ["product"]),
            [],
            "product_no",
        )
    )
    profiles = checkpoint(
        _build_profiles(
            look_up(counts, products, ["product"], salt_by="nome"), min_lines
        )
    )
    assignments = checkpoint(
        _cluster_profiles(profiles, products.count() + 1, n_segments)
    )

    profile_entries = assignments.select(
        "nome", "n_lines", "segment", F.inline("profile")
    )
    sums = profile_entries.groupBy("segment", "product_no").agg(
        F.sum("weight").alias("sum")
    )
    sizes = assignments.groupBy("segment").count()
    centroids = checkpoint(
        null_safe_join(sums, sizes, ["segment"]).selectExpr(
            "segment", "product_no", "sum / count AS mean"
        )
    )
    return _compute_squared_distances(profile_entries, centroids), centroids.join(
        products, "product_no"
    ).select("segment", "product", "mean")


def fill_empty_segments(assignments: DataFrame, empty_segments: list[int]) -> DataFrame:
    """Reassign one distinct profile to each empty segment, where possible without emptying another segment."""
    if not empty_segments:
        return assignments
    reserved_profiles = (
        assignments.groupBy("segment")
        .agg(F.min("profile").alias("profile"))
        .drop("segment")
    )
    spare_profiles = (
        assignments.select("profile")
        .subtract(reserved_profiles)
        .orderBy("profile")
        .limit(len(empty_segments))
    )
    reassignments = spare_profiles.agg(
        F.sort_array(F.collect_list("profile")).alias("spare")
    ).select(
        F.inline(F.arrays_zip("spare", F.lit(empty_segments))).alias(
            "profile", "moved_to"
        )
    )
    joined = null_safe_join(assignments, reassignments, ["profile"], "left")
    return joined.withColumn("segment", F.coalesce("moved_to", "segment")).drop(
        "moved_to"
    )


def _build_profiles(counts: DataFrame, min_lines: int) -> DataFrame:
    """Build one profile per regular customer, with at most one entry per product regardless of purchase volume.

    Counts are converted to shares of the total before normalising, so proportional counts give bit-identical profiles.
    """

    def to_share(entry: Column) -> Column:
        return entry["count"] / F.col("n_lines")

    def normalise(entry: Column) -> Column:
        return F.struct(
            entry.product_no.alias("product_no"),
            (to_share(entry) / F.col("length")).alias("weight"),
        )

    product_counts = F.sort_array(F.collect_list(F.struct("product_no", "count")))
    l2_norm = F.sqrt(
        F.aggregate("bought", F.lit(0.0), lambda acc, entry: acc + to_share(entry) ** 2)
    )
    return (
        counts.groupBy("nome")
        .agg(F.sum("count").alias("n_lines"), product_counts.alias("bought"))
        .filter(F.col("n_lines") >= min_lines)
        .withColumn("length", evaluate_once(l2_norm))
        .select("nome", "n_lines", F.transform("bought", normalise).alias("profile"))
    )


def _cluster_profiles(
    profiles: DataFrame, dimensions: int, n_segments: int
) -> DataFrame:
    """Add ``segment`` using k-means. Training rows are partitioned and sorted by profile, so the result is deterministic."""
    distinct_profiles = checkpoint(profiles.groupBy("profile").count())
    n_profiles = distinct_profiles.count()
    if n_profiles <= n_segments:
        return fill_empty_segments(
            profiles.withColumn("segment", F.lit(1)), list(range(2, n_profiles + 1))
        )

    features = _sparse_vector(F.col("profile"), dimensions)
    training = checkpoint(
        distinct_profiles.repartition(
            math.ceil(n_profiles / _PROFILES_PER_PARTITION), "profile"
        )
        .sortWithinPartitions("profile")
        .select(features.alias("features"), "count")
    )
    # The default k-means|| initialisation favours outliers, which end up as single-customer segments.
    k_means = KMeans(
        k=n_segments,
        initMode="random",
        weightCol="count",
        maxIter=_UNLIMITED_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    candidate_models = (k_means.setSeed(seed).fit(training) for seed in _SEEDS)
    best_model = min(
        candidate_models,
        key=lambda model: round(model.summary.trainingCost / n_profiles, 9),
    )
    predictions = best_model.transform(profiles.withColumn("features", features))
    assignments = predictions.select(
        "nome", "n_lines", "profile", (F.col("prediction") + 1).alias("segment")
    )
    non_empty_segments = {
        segment
        for segment, size in enumerate(best_model.summary.clusterSizes, 1)
        if size
    }
    return fill_empty_segments(
        assignments, sorted(set(range(1, n_segments + 1)) - non_empty_segments)
    )


def _compute_squared_distances(
    profile_entries: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each unit-norm profile's squared distance to its centroid: 1 - 2 (profile . centroid) + centroid . centroid."""
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(mean * mean) AS squared_length")
    )
    dot_products = (
        look_up(profile_entries, centroids, ["segment", "product_no"], salt_by="nome")
        .groupBy("nome", "n_lines", "segment")
        .agg(F.expr("sum(weight * mean) AS overlap"))
    )
    # Safe to broadcast: the norms have only one row per segment.
    return null_safe_join(
        dot_products, F.broadcast(squared_norms), ["segment"]
    ).selectExpr(
        "nome",
        "n_lines",
        "segment",
        "greatest(1 - 2 * overlap + squared_length, 0) AS distance",
    )


def _sparse_vector(profile: Column, dimensions: int) -> Column:
    """Convert a profile to a sparse vector via JSON, since MLlib has no function that builds one from columns."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(dimensions),
        "indices": profile.product_no,
        "values": profile.weight,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector
