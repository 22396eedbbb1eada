"""Row numbers and running totals for groups that are too large for one task.

A window partitioned by round would send a large holiday round to a single task. Instead, `sort_and_checkpoint`
range-partitions and checkpoints the rows, splitting a large group into one segment per partition. Each segment is
processed independently, then adjusted using the aggregates of the group's other segments. The only window over a
whole group reads one row per segment, so its size is bounded by the number of partitions.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import (
    null_safe_join,
    find_hot_keys,
    fits_broadcast_threshold,
)
from packhouse.functions import ColumnOrName

POSITION_COL = "_position"
_PARTITION_COL = "_part"

Unpack = Callable[[DataFrame], DataFrame] | None


def sort_and_checkpoint(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], unpack: Unpack = None
) -> DataFrame:
    """Sort and checkpoint the rows so downstream steps and retries see the same partitions.

    The sort keys must start with the grouping columns used for numbering or summing. `POSITION_COL` increases
    in sort order and is consecutive within a partition. If given, ``unpack`` expands packed rows
    after the sort.
    """
    return checkpoint(with_positions(df, sort_keys, unpack))


def with_positions(
    df: DataFrame, sort_keys: Sequence[ColumnOrName], unpack: Unpack = None
) -> DataFrame:
    """Sort the rows and add partition and position columns. Use `sort_and_checkpoint` if the result is reused."""
    sorted_df = df.orderBy(*sort_keys)
    position_cols = {
        _PARTITION_COL: F.spark_partition_id(),
        POSITION_COL: F.monotonically_increasing_id(),
    }
    return (unpack(sorted_df) if unpack else sorted_df).withColumns(position_cols)


def with_row_number(
    sorted_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group to the output of `sort_and_checkpoint`, without shuffling it.

    The per-segment offsets are broadcast if they fit the threshold. Otherwise each task numbers its own segments,
    and only the offsets of groups that continue from an earlier partition are broadcast.
    """
    segment_keys = [_PARTITION_COL, *group_cols]
    segments = sorted_df.groupBy(*segment_keys).agg(
        F.count("*").alias("size"), F.min(POSITION_COL).alias("_first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(_PARTITION_COL)
    ) - F.col("size")
    offsets = checkpoint(
        segments.select(*segment_keys, "_first", n_preceding.alias("_earlier"))
    )
    if fits_broadcast_threshold(offsets):
        with_offsets = null_safe_join(
            sorted_df, F.broadcast(offsets), segment_keys, "left"
        ).withColumn(output_col, F.col(POSITION_COL) - F.col("_first"))
    else:
        indexed_df = sorted_df.withColumn(
            output_col, _offset_in_run(F.to_json(F.struct(*segment_keys)))
        )
        with_offsets = null_safe_join(
            indexed_df,
            F.broadcast(offsets.filter("_earlier > 0")),
            segment_keys,
            "left",
        )
    row_number = F.col(output_col) + F.coalesce("_earlier", F.lit(0)) + 1
    return with_offsets.withColumn(output_col, row_number).drop(
        _PARTITION_COL, POSITION_COL, "_first", "_earlier"
    )


def with_running_sum(
    sorted_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's cumulative sum through the current row (``running``) and its total (``overall``)."""
    segment_window = Window.partitionBy(_PARTITION_COL, *group_cols)
    running_window = segment_window.orderBy(POSITION_COL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_cols = {
        "running": F.sum(value_col).over(running_window)
        + F.coalesce("_earlier_pieces", F.lit(0)),
        "overall": F.coalesce("_all_pieces", F.sum(value_col).over(segment_window)),
    }
    return _aggregate_across_partitions(
        sorted_df, group_cols, F.sum, value_col, sum_cols
    )


def with_running_sum_unsorted(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the `with_running_sum` columns to a materialized but unsorted DataFrame.

    Only large groups go through `sort_and_checkpoint`; the rest use a regular window and are shuffled once.
    """
    hot_keys = find_hot_keys(df, group_cols)
    group_window = Window.partitionBy(*group_cols).orderBy(order_col)
    frame_ends = {"running": Window.currentRow, "overall": Window.unboundedFollowing}
    sum_cols = {
        name: F.sum(value_col).over(
            group_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
    sorted_hot_df = sort_and_checkpoint(
        null_safe_join(df, hot_keys, group_cols, "left_semi"), [*group_cols, order_col]
    )
    return (
        null_safe_join(df, hot_keys, group_cols, "left_anti")
        .withColumns(sum_cols)
        .unionByName(with_running_sum(sorted_hot_df, group_cols, value_col))
    )


def with_preceding_max(
    sorted_df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum value over the group's preceding rows, or null for its first row."""
    preceding_window = (
        Window.partitionBy(_PARTITION_COL, *group_cols)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(
        F.max(value_col).over(preceding_window), "_earlier_pieces"
    )
    return _aggregate_across_partitions(
        sorted_df, group_cols, F.max, value_col, {output_col: preceding_max}
    )


def _offset_in_run(key: Column) -> Column:
    """Return each row's 0-based offset within its run of consecutive equal keys in the partition."""

    @F.arrow_udf("long")
    def compute_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, next_offset = None, 0
        for batch in batches:
            keys = batch.to_numpy(zero_copy_only=False)
            indices = np.arange(len(batch))
            is_run_start = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
            offsets = indices - np.maximum.accumulate(
                np.where(is_run_start, indices, -next_offset)
            )
            last_key, next_offset = keys[-1], offsets[-1] + 1
            yield pa.array(offsets)

    # The result depends on adjacent rows, so mark the UDF nondeterministic to prevent filter pushdown.
    return compute_offsets.asNondeterministic()(key)


def _aggregate_across_partitions(
    sorted_df: DataFrame,
    group_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_cols: dict[str, Column],
) -> DataFrame:
    """Add ``output_cols``, which may reference the ``_earlier_pieces`` and ``_all_pieces`` aggregates.

    Both aggregates are null for groups that lie within a single partition.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_PARTITION_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_aggs = (
        sorted_df.groupBy(_PARTITION_COL, *group_cols)
        .agg(agg_func(value_col).alias("_piece"))
        .select(
            _PARTITION_COL,
            *group_cols,
            agg_func("_piece").over(preceding_window).alias("_earlier_pieces"),
            agg_func("_piece").over(group_window).alias("_all_pieces"),
            F.count("*").over(group_window).alias("_n_pieces"),
        )
        .filter("_n_pieces > 1")
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    return (
        null_safe_join(
            sorted_df, F.broadcast(segment_aggs), [_PARTITION_COL, *group_cols], "left"
        )
        .withColumns(output_cols)
        .drop(
            _PARTITION_COL, POSITION_COL, "_earlier_pieces", "_all_pieces", "_n_pieces"
        )
    )
