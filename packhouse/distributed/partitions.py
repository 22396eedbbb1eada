"""Distribute rows evenly across cluster cores or backfill batches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint, new_checkpoint_path


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan so expensive downstream work uses every core. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.select().rdd.getNumPartitions() < parallelism
        else df
    )


def assign_batch(id_col: str, n_batches: int) -> Column:
    """Hash each row's id to a 0-based batch number, for loading a table in batches."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_batches))


def split_into_batches(df: DataFrame, id_col: str, batch_size: int) -> list[DataFrame]:
    """Compute the rows once and return materialized batches of about ``batch_size`` rows, or none for empty input."""
    df = checkpoint(df)
    n_batches = math.ceil(df.count() / batch_size)
    if n_batches <= 1:
        return [df] * n_batches
    path = new_checkpoint_path(df.sparkSession, "batches")
    batched_df = df.withColumn("_batch", assign_batch(id_col, n_batches))
    batched_df.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(path)
    materialized_df = df.sparkSession.read.schema(batched_df.schema).parquet(path)
    return [
        materialized_df.filter(F.col("_batch") == batch).drop("_batch")
        for batch in range(n_batches)
    ]
