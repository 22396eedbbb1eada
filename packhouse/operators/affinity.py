"""Market basket analysis: products that are ordered together.

Orders are never exploded into pairs or subsets. Pairs are counted locally on a binary matrix per batch of orders,
and Spark sums the partial counts. Larger itemsets are mined level by level using bitmaps.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.distributed.partitions import assign_batch

# Maximum number of products per matrix. Limits memory use without affecting results.
MAX_MATRIX_COLUMNS = 512
# Approximate candidate itemsets per task, and 64-bit words processed at a time. These also only limit memory use.
SETS_PER_TASK = 100_000
_WORDS_PER_BATCH = 1 << 15


def collect_product_sets(purchases: DataFrame) -> DataFrame:
    """Return one checkpointed row per order with its distinct ``products``, bounded by the number of items on the form."""
    orders = purchases.groupBy("response_id").agg(
        F.collect_set("product").alias("products")
    )
    return checkpoint(orders.select("products"))


def find_product_pairs(purchases: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their confidence and lift."""
    orders = collect_product_sets(purchases)
    co_occurrences = checkpoint(count_co_occurrences(orders))
    product_counts = co_occurrences.filter("product_a = product_b").select(
        "product_a", "n_both"
    )
    pairs = co_occurrences.filter(
        (F.col("product_a") < F.col("product_b")) & (F.col("n_both") >= min_orders)
    )
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs,
            product_counts.toDF(f"product_{side}", f"n_{side}"),
            [f"product_{side}"],
            "left",
        )
    confidence = F.col("n_both") / F.col("n_a")
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * orders.count() / F.col("n_b")}
    )


def find_frequent_itemsets(
    purchases: DataFrame, min_orders: int = 20, support_divisor: int = 200
) -> DataFrame:
    """Find frequent itemsets of two or more non-basket products with the Apriori algorithm.

    An itemset is frequent if it occurs in at least ``min_orders`` orders and its support is at least ``1 / support_divisor``.
    Orders are checkpointed once as bitmap blocks. Each itemset size takes one pass over the blocks to count candidates
    generated from the previous level, so a long order costs no more than a short one. Itemsets stay on the executors. Only
    frequent single products are collected to the driver: at most ``support_divisor`` times the average products per order.
    """
    orders = collect_product_sets(purchases.filter("NOT is_basket"))
    total_orders = max(orders.count(), 1)
    min_count = max(min_orders, math.ceil(total_orders / support_divisor))
    product_counts = (
        orders.select(F.explode("products").alias("product")).groupBy("product").count()
    )
    # Sort products by ascending frequency, so fewer itemsets share a prefix and fewer candidates are generated.
    product_names = [
        name
        for name, _ in sorted(
            product_counts.filter(F.col("count") >= min_count).collect(),
            key=lambda row: row[::-1],
        )
    ]
    blocks = _build_bitmap_blocks(orders, product_names)

    level = orders.sparkSession.range(len(product_names)).select(
        F.array(F.col("id").cast("int")).alias("items")
    )
    frequent_itemsets = level.withColumn("n_orders", F.lit(0).cast("bigint")).limit(0)
    for size in range(2, len(product_names) + 1):
        candidates = _generate_candidate_itemsets(level, size)
        if not (n_candidates := candidates.count()):
            break
        level = checkpoint(
            _count_itemset_support(blocks, candidates, n_candidates, size).filter(
                F.col("n_orders") >= min_count
            )
        )
        frequent_itemsets = frequent_itemsets.unionByName(level)
    item_names = F.transform(
        "items", lambda item: F.get(F.lit(product_names).cast("array<string>"), item)
    )
    return frequent_itemsets.select(
        F.sort_array(item_names).alias("products"),
        F.size("items").alias("n_products"),
        "n_orders",
        (F.col("n_orders") / total_orders).alias("support"),
    )


def count_co_occurrences(orders: DataFrame) -> DataFrame:
    """Count the orders containing each pair ``product_a <= product_b`` as ``n_both``, including self-pairs."""

    def count_batch(product_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        encoded = product_lists.flatten().dictionary_encode()
        product_names = encoded.dictionary
        if len(product_names) > MAX_MATRIX_COLUMNS and len(product_lists) > 1:
            yield from count_batch(product_lists[: len(product_lists) // 2])
            yield from count_batch(product_lists[len(product_lists) // 2 :])
            return
        matrix = np.zeros((len(product_lists), len(product_names)), np.float32)
        matrix[
            np.repeat(np.arange(len(product_lists)), product_lists.value_lengths()),
            encoded.indices,
        ] = 1
        counts = np.triu(matrix.T @ matrix).astype(np.int64)
        left, right = counts.nonzero()
        yield pa.record_batch(
            [product_names.take(left), product_names.take(right), counts[left, right]],
            ["left", "right", "n"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch["products"])

    return (
        orders.mapInArrow(count_partition, "left string, right string, n bigint")
        .groupBy(
            F.least("left", "right").alias("product_a"),
            F.greatest("left", "right").alias("product_b"),
        )
        .agg(F.sum("n").alias("n_both"))
    )


def _build_bitmap_blocks(orders: DataFrame, product_names: Sequence[str]) -> DataFrame:
    """Build one checkpointed row per batch of orders. ``bits`` holds ``n_words`` words per listed product, one bit per order."""

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_by_name = {name: index for index, name in enumerate(product_names)}
        for batch in batches:
            product_lists = batch["products"]
            n_words = math.ceil(len(batch) / 64)
            encoded = product_lists.flatten().dictionary_encode()
            index_map = np.array(
                [
                    index_by_name.get(name, -1)
                    for name in encoded.dictionary.to_pylist()
                ],
                np.int64,
            )
            product_idx = index_map[encoded.indices]
            order_idx = np.repeat(
                np.arange(len(product_lists)), product_lists.value_lengths()
            )
            product_idx, order_idx = (
                product_idx[product_idx >= 0],
                order_idx[product_idx >= 0],
            )
            bitmaps = np.zeros((len(product_names), n_words), np.int64)
            np.bitwise_or.at(
                bitmaps, (product_idx, order_idx // 64), 1 << order_idx % 64
            )
            yield pa.record_batch({"n_words": [n_words], "bits": [bitmaps.tobytes()]})

    return checkpoint(orders.mapInArrow(pack_bitmaps, "n_words bigint, bits binary"))


def _generate_candidate_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of length ``size`` by merging pairs of sorted ``items`` arrays that differ only in the last item."""
    split = itemsets.select(
        F.slice("items", 1, size - 2).alias("stem"),
        F.element_at("items", -1).alias("last"),
    )
    prefix_pairs = split.join(
        split.withColumnRenamed("last", "added").hint("merge"), "stem"
    ).filter("last < added")
    return prefix_pairs.select(
        F.concat("stem", F.array("last", "added")).alias("items")
    )


def _count_itemset_support(
    blocks: DataFrame, candidates: DataFrame, n_candidates: int, size: int
) -> DataFrame:
    """Compute the exact ``n_orders`` of every candidate. Each task counts one candidate bucket in one partition of blocks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_by_bucket = {}
        for batch in batches:
            for n_words, block, bucket, flat_items in zip(*batch.columns):
                bitmaps = np.frombuffer(block.as_py(), np.uint64).reshape(
                    -1, n_words.as_py()
                )
                if bucket.as_py() not in state_by_bucket:
                    itemsets = np.array(flat_items.values).reshape(-1, size)
                    state_by_bucket[bucket.as_py()] = itemsets, np.zeros(
                        len(itemsets), np.int64
                    )
                itemsets, counts = state_by_bucket[bucket.as_py()]
                chunk_size = max(1, _WORDS_PER_BATCH // bitmaps.shape[1])
                for start in range(0, len(itemsets), chunk_size):
                    first, *others = itemsets[start : start + chunk_size].T
                    intersection = bitmaps[first]
                    for other in others:
                        intersection &= bitmaps[other]
                    counts[start : start + chunk_size] += np.bitwise_count(
                        intersection
                    ).sum(axis=1, dtype=np.uint32)
        for itemsets, counts in state_by_bucket.values():
            items = pa.ListArray.from_arrays(
                np.arange(0, itemsets.size + 1, size), itemsets.ravel()
            )
            yield pa.record_batch({"items": items, "n": counts})

    n_buckets = math.ceil(n_candidates / SETS_PER_TASK)
    partitioned = candidates.withColumn(
        "lot", assign_batch("items", n_buckets)
    ).repartition(n_buckets, "lot")
    buckets = checkpoint(
        partitioned.groupBy("lot").agg(
            F.flatten(F.collect_list("items")).alias("members")
        )
    )
    partial_counts = blocks.crossJoin(buckets.hint("shuffle_replicate_nl")).mapInArrow(
        count_partition, "items array<int>, n bigint"
    )
    return partial_counts.groupBy("items").agg(F.sum("n").alias("n_orders"))
