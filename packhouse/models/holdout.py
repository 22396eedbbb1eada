"""Helpers for holding out each hub's latest round as a test set and writing evaluation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.sources.folders import VersionedFolder

MIN_ROUNDS = 4


def with_rounds_to_test(df: DataFrame) -> DataFrame:
    """Add ``rounds_to_test`` to per-round aggregates: 0 for the hub's test round, 1 for the round before, and so on.

    The test round is the hub's latest. Hubs with fewer than ``MIN_ROUNDS`` rounds have no test round and get null.
    """
    last_round = F.max("round_no").over(Window.partitionBy("hub_id"))
    return df.withColumn(
        "rounds_to_test",
        F.when(last_round >= MIN_ROUNDS, last_round - F.col("round_no")),
    )


def write_evaluation(metrics: DataFrame, output: str, model_name: str) -> None:
    """Store a model's scores as JSON, in a new version of ``<output>/evaluations/<model>``."""
    metrics.write.json(
        VersionedFolder(
            metrics.sparkSession, f"{output}/evaluations/{model_name}"
        ).next_path()
    )
