"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

Every candidate is covered without materializing all pairs in a bucket:

1. Deduplicate documents with identical shingle sets.
2. Select each bucket's most central member as its leader and verify the other members (followers) against it only.
   This resolves a group of near-duplicates in about one comparison per member.
3. A leader's followers may still span several connected components. Prune those that share too few shingles with other
   components to possibly match. This eliminates buckets caused only by boilerplate.
4. Compare the remaining candidates exactly, in bounded-size tiles that each return only a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.components import with_component_id
from packhouse.distributed.joins import null_safe_join
from packhouse.llm.frames import column, map_texts, semi_join_ids, anti_join_ids
from packhouse.llm.sketches import compute_band_keys, compute_shingle_sets, sketch
from packhouse.llm.tiles import TILE_KEY, union_components, with_tiles

_SHINGLES_PER_BATCH = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and candidate generation settings.

    With the default bands, LSH misses a pair at 80% similarity about 3 times in a million, and one at 90% almost never.
    Each side of a tile holds about ``tile_docs`` documents, or fewer if their total size exceeds ``tile_shingles``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_rows: int = 5
    tile_docs: int = 1_000
    tile_shingles: int = 1_000_000

    def reached(
        self, overlap: Column | np.ndarray, summed_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets with this intersection size meet the Jaccard threshold, using integer arithmetic."""
        return (100 + self.min_percent) * overlap >= self.min_percent * summed_sizes


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Text is split on ASCII whitespace and only A-Z are lowercased. Every match is verified against both full sets of
    64-bit shingle hashes. A text shorter than the shingle width yields one shingle. Rows with null or blank text, or a
    null id, match nothing and are kept. Rows that share an id form one node with the edges of all their texts, and each
    still gets an output row. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    sketches = checkpoint(_compute_sketches(texts, similarity))
    by_fingerprint = sketches.filter("size > 0 AND id IS NOT NULL").groupBy(
        "fingerprint"
    )
    distinct_sets = checkpoint(
        by_fingerprint.agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
    )

    followers = checkpoint(_assign_bucket_leaders(distinct_sets))
    candidate_ids = followers.select(F.explode(F.array("id", "leader")).alias("id"))
    shingle_sets = checkpoint(
        _shingle_texts(semi_join_ids(texts, "id", candidate_ids).distinct(), similarity)
    )
    nodes = shingle_sets.groupBy("id").agg(
        F.min(F.size("shingles")).cast("long").alias("size")
    )
    nodes = checkpoint(
        with_component_id(
            nodes,
            "id",
            _verify_leader_pairs(followers, shingle_sets, similarity),
            "component",
        )
    )
    follower_edges = _link_followers(followers, nodes, shingle_sets, similarity)
    roots = with_component_id(nodes, "component", follower_edges, "root").select(
        "id", "root"
    )

    fingerprint_roots = distinct_sets.join(roots, "id", "left").select(
        "fingerprint", F.coalesce("root", "id").alias("root")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    doc_components = null_safe_join(
        sketches, fingerprint_roots, ["fingerprint"], "left"
    ).select("id", "size", component.alias("component"))
    return _merge_components_by_id(checkpoint(doc_components)).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("component_id").eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as ``kept``, preserving all columns."""
    groups = group_near_duplicates(docs, similarity, id_col=id_col, text_col=text_col)
    return anti_join_ids(
        docs, id_col, checkpoint(groups.filter("NOT kept").select(column(id_col)))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> dict:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        band_keys = compute_band_keys(
            sketch(shingle_sets, similarity.n_bands * similarity.band_rows),
            similarity.n_bands,
        )
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "buckets": list(band_keys),
        }

    return map_texts(
        texts,
        "text",
        sketch_batch,
        "size long, fingerprint binary, buckets array<long>",
    ).drop("text")


def _shingle_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: list[bytes]) -> dict:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(batch, similarity.shingle_words)
            ]
        }

    return map_texts(texts, "text", shingle_batch, "shingles array<long>").drop("text")


def _merge_components_by_id(doc_components: DataFrame) -> DataFrame:
    """Merge components that share a document id and add the resulting ``component_id``."""
    component_bounds = doc_components.groupBy("id").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    edges = null_safe_join(
        doc_components, component_bounds.filter("lowest != highest"), ["id"]
    ).select("component", "lowest")
    return with_component_id(doc_components, "component", edges, "component_id")


def _assign_bucket_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Return distinct ``id, leader`` pairs. A bucket's leader is the member with the largest total bucket size."""
    members = distinct_sets.select("id", F.explode("buckets").alias("bucket"))
    colliding_members = null_safe_join(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    # A document has at most one row per band, which bounds the window partition size.
    scored_members = checkpoint(
        colliding_members.select(
            "id", "bucket", F.sum("count").over(Window.partitionBy("id")).alias("reach")
        )
    )
    leaders = scored_members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("reach"), "id"))["id"].alias("leader")
    )
    return (
        null_safe_join(scored_members, leaders, ["bucket"])
        .select("id", "leader")
        .filter("id != leader")
        .distinct()
    )


def _verify_leader_pairs(
    followers: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_sets = shingle_sets.hint("merge")
    pairs = null_safe_join(
        null_safe_join(followers, shingle_sets, ["id"]),
        shingle_sets.toDF("leader", "led"),
        ["leader"],
    )
    overlap = F.size(F.array_intersect("shingles", "led")).cast("long")
    summed_sizes = F.size("shingles").cast("long") + F.size("led")
    return pairs.filter(similarity.reached(overlap, summed_sizes)).select(
        "id", "leader"
    )


def _link_followers(
    followers: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges connecting the components of followers that share a leader and meet the similarity threshold."""
    members = checkpoint(
        _find_multi_component_followers(followers.join(nodes, "id")).select(
            "leader", "id", "component", "size"
        )
    )
    unresolved_sets = shingle_sets.hint("merge").join(
        members.select("id", "component").distinct(), "id"
    )
    max_overlap = F.col("n_foreign")
    size = F.col("size")
    # Prune by size: a matching set is at least as large as both the overlap and the smallest remaining follower.
    candidates = members.join(
        _count_cross_component_shingles(unresolved_sets), "id"
    ).filter(similarity.reached(max_overlap, size + max_overlap))
    candidates = _find_multi_component_followers(checkpoint(candidates)).filter(
        similarity.reached(max_overlap, size + F.col("min_size"))
    )
    remaining = _find_multi_component_followers(
        checkpoint(candidates.select(*members.columns))
    )

    def count_chunks(n_docs: Column, n_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(
                n_docs / similarity.tile_docs, n_shingles / similarity.tile_shingles
            )
        )

    # Members of the largest component are already connected, so skip comparisons between them.
    n_docs = F.col("n_docs")
    n_shingles = F.col("n_shingles")
    largest = F.col("largest")
    n_left = count_chunks(
        n_docs - largest["n_docs"], n_shingles - largest["n_shingles"]
    )
    candidate_sets = remaining.join(shingle_sets.hint("merge"), "id")
    tiles = with_tiles(
        candidate_sets,
        F.col("component") != largest["component"],
        n_left,
        count_chunks(n_docs, n_shingles),
    )
    component_type = nodes.schema["component"].dataType.simpleString()
    return (
        tiles.select(
            "leader", *TILE_KEY, "is_left", "is_right", "component", "shingles"
        )
        .groupBy("leader", *TILE_KEY)
        .applyInArrow(
            lambda tile: _link_tile(tile, similarity),
            f"component {component_type}, other {component_type}",
        )
    )


def _find_multi_component_followers(members: DataFrame) -> DataFrame:
    """Keep the groups of followers that span multiple components, and add per-leader statistics."""
    component_stats = members.groupBy("leader", "component").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("n_shingles"),
        F.min("size").alias("min_size"),
    )
    leader_stats = component_stats.groupBy("leader").agg(
        F.max(F.struct("n_docs", "n_shingles", "component")).alias("largest"),
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_shingles").alias("n_shingles"),
        F.min("min_size").alias("min_size"),
    )
    return null_safe_join(
        members, leader_stats.filter("n_docs > largest.n_docs"), ["leader"]
    )


def _count_cross_component_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count each document's shingles that also occur in another component, an upper bound on cross-component overlap."""
    occurrences = shingle_sets.select(
        "id", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("foreign"))
        .filter("foreign")
    )
    return (
        null_safe_join(occurrences, shared_shingles, ["shingle"])
        .groupBy("id")
        .agg(F.count("*").alias("n_foreign"))
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of a tile's matches, computing exact overlaps as a product of incidence matrices."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )

    _, shingle_ids, shingle_counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    shared_indices = np.flatnonzero(shingle_counts[shingle_ids] > 1)
    shared_indices = shared_indices[np.argsort(shingle_ids[shared_indices])]
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[shared_indices]
    col_indices = (np.cumsum(shingle_counts > 1) - 1)[shingle_ids[shared_indices]]
    batch_boundaries = np.flatnonzero(np.diff(col_indices // _SHINGLES_PER_BATCH)) + 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for rows, columns in zip(
        np.split(row_indices, batch_boundaries),
        np.split(col_indices % _SHINGLES_PER_BATCH, batch_boundaries),
    ):
        incidence = np.zeros(
            (len(shingle_sets), columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, columns] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)

    left_matches, right_matches = np.nonzero(
        similarity.reached(overlaps, sizes[left, None] + sizes[right])
    )
    components = tile["component"].combine_chunks().dictionary_encode()
    component_ids = components.dictionary
    codes = components.indices.to_numpy()
    roots = np.arange(len(component_ids))
    union_components(roots, codes[left[left_matches]], codes[right[right_matches]])
    merged_indices = np.flatnonzero(roots != np.arange(len(component_ids)))
    return pa.table(
        {
            "component": component_ids.take(merged_indices),
            "other": component_ids.take(roots[merged_indices]),
        }
    )
