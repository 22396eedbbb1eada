"""Shard rows once before they are expanded, so downstream aggregations and joins need no further shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import SHARD_COL, null_safe_join, find_hot_keys
from packhouse.distributed.sessions import moved_to, clone_session

# Small enough to sort in memory even after a 20x fan-out.
_ROWS_PER_TASK = 10_000

_PRESERVE_SHARDS_CONF = {
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    "spark.sql.adaptive.enabled": False,
    # Let DataFrames co-partitioned on a subset of the join keys join without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": False,
    # Without AQE, sizes are only estimates, so broadcast only tables that were explicitly measured.
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # With no shuffle between them, the partial and final sort aggregates share one sort.
    "spark.sql.execution.useObjectHashAggregateExec": False,
}


def in_shards(rows: DataFrame, group: str, member: str) -> list[DataFrame]:
    """Split the rows into one or two DataFrames, keeping all rows of each (group, member) key together.

    The first is partitioned by a new `SHARD_COL` column. A shard holds a small group or some members of a large one.
    This DataFrame uses its own session; call `moved_to` to move results back. Any members too large for a single
    shard are returned in a second, unsharded DataFrame.
    """
    spark, keys = rows.sparkSession, [group, member]
    hot_groups = find_hot_keys(rows, [group])
    hot_members = find_hot_keys(
        null_safe_join(rows, hot_groups, [group], "left_semi"), keys
    )
    shard_id = F.xxhash64(
        group, F.pmod(F.xxhash64(member), F.coalesce("_n_salts", F.lit(1)))
    )
    shardable_df = null_safe_join(
        null_safe_join(rows, hot_members, keys, "left_anti"),
        hot_groups,
        [group],
        "left",
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(rows.count() / _ROWS_PER_TASK)
    )
    session = clone_session(
        spark, {**_PRESERVE_SHARDS_CONF, "spark.sql.shuffle.partitions": n_partitions}
    )
    sharded_df = (
        moved_to(session, shardable_df)
        .withColumn(SHARD_COL, shard_id)
        .drop("_n_salts")
        .repartition(SHARD_COL)
    )
    return (
        [sharded_df]
        if hot_members.isEmpty()
        else [
            sharded_df,
            checkpoint(null_safe_join(rows, hot_members, keys, "left_semi")),
        ]
    )
