"""Entity resolution for product names across forms, ready-made baskets and growers' lots.

Raw names (the ``wording`` column) that differ only in spelling share a normalised key. Keys are then linked if they
differ by a remark, a typo or truncation. A qualifier that may name a variety, as in ``Tomate (cereja)``, is not treated
as a remark. Co-occurrence further guards against false matches: names that usually appear on the same form are
different products, however similar. Matching runs on distinct names and only compares those that share a blocking key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.components import with_component_id
from packhouse.distributed.joins import null_safe_join
from packhouse.distributed.near_matches import find_one_edit_pairs
from packhouse.form import CURRENCY_PREFIX, Basket
from packhouse.functions.amounts import MEASURE_WORD
from packhouse.functions.headers import has_unit
from packhouse.functions.product_names import (
    REMARK_PHRASES,
    name_key,
    tokenise_name,
    short_name,
    strip_offer,
    strip_remarks,
)

# Rules for linking one name to another, highest priority first.
MATCH_RULES = ("remark", "typo", "short_name")

# A word counts as a typo only if its correction meets this minimum length and relative frequency.
_MIN_TYPO_LETTERS = 5
_MIN_TYPO_RATIO = 20

# An unknown qualifier is a remark if it appears on at least this many crops. Varieties, even colours, appear on fewer.
_MIN_REMARK_CROPS = 12


def collect_product_mentions(
    items: DataFrame, baskets: Sequence[Basket], lots: DataFrame
) -> DataFrame:
    """Count occurrences of each ``wording`` by ``source``, and also by round for forms.

    ``is_goods`` separates product headers from other questions: they contain a unit or a price, even if unparseable.
    """
    is_goods = has_unit("label") | F.col("header").contains(CURRENCY_PREFIX.strip())
    form_mentions = items.filter("listed").groupBy(
        F.trim("produto").alias("wording"), "round_id"
    )
    form_mentions = form_mentions.agg(
        F.count("*").alias("n_uses"), F.bool_or(is_goods).alias("is_goods")
    )
    contents = F.lit(
        [product for basket in baskets for product in basket.contents]
    ).cast("array<string>")
    basket_mentions = (
        items.sparkSession.range(1)
        .select(F.explode(contents), F.lit("basket"))
        .toDF("wording", "source")
    )
    other_mentions = basket_mentions.union(
        lots.select("product", F.lit("lot"))
    ).groupBy("wording", "source")
    other_mentions = other_mentions.agg(
        F.count("*").alias("n_uses"), F.lit(True).alias("is_goods")
    )
    return form_mentions.withColumn("source", F.lit("form")).unionByName(
        other_mentions, allowMissingColumns=True
    )


def match_products(mentions: DataFrame) -> DataFrame:
    """Return one row per source and raw name with its canonical ``product``, ``product_id`` and match ``basis``.

    The canonical name is the most frequent raw name, preferring those on forms. Its basis is ``name``, its spelling
    variants get ``spelling``, and other matches get one of `MATCH_RULES`. A name that matches two products equally
    well remains a separate product. Blank names and non-product questions get ``no_product`` and a null product.
    """
    mentions = checkpoint(mentions)
    raw_names = mentions.groupBy("source", "wording").agg(
        F.sum("n_uses").alias("n_uses"), F.bool_or("is_goods").alias("is_goods")
    )
    raw_names = checkpoint(raw_names.withColumn("key", name_key("wording")))
    on_form = F.col("source") == "form"
    names = checkpoint(
        raw_names.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.max_by("wording", F.struct(on_form, "n_uses", "wording")).alias("name"),
            F.sum("n_uses").alias("n_uses"),
            F.bool_or("is_goods").alias("is_goods"),
            F.bool_or(on_form).alias("on_form"),
        )
    )
    offers = null_safe_join(
        mentions.filter(on_form),
        raw_names.filter(on_form).select("wording", "key"),
        ["wording"],
    )
    links = checkpoint(
        _select_best_links(
            _drop_co_occurring_candidates(
                _generate_match_candidates(names), offers.select("key", "round_id")
            )
        )
    )

    basis = (
        F.when(F.isnull("product_id"), "no_product")
        .when(F.col("wording") == F.col("product"), "name")
        .otherwise(F.coalesce("rule", F.lit("spelling")))
    )
    matched = null_safe_join(
        raw_names, _resolve_canonical_products(names, links), ["key"], "left"
    )
    return matched.select(
        "source", "wording", "product_id", "product", basis.alias("basis"), "n_uses"
    )


def with_product(df: DataFrame, name_column: str, matches: DataFrame) -> DataFrame:
    """Add the canonical ``product_id`` and ``product`` by joining to ``matches`` on the normalised ``name_column``."""
    products = matches.select(
        name_key("wording").alias("_key"), "product_id", "product"
    ).distinct()
    keyed = df.withColumn("_key", name_key(name_column)).drop("product_id", "product")
    return null_safe_join(keyed, products, ["_key"], "left").drop("_key")


def compute_product_balance(
    demand: DataFrame, lots: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute demand, supply and the selling price range per delivery date, canonical product and unit.

    Lots with a null or negative quantity are ignored. Without a valid lot, ``supply`` and ``shortfall`` are null.
    """
    crop_key = ("delivery_date", "product", "unit")
    price = F.when(~F.col("is_basket"), F.col("preco"))
    ordered = demand.groupBy(*crop_key).agg(
        F.sum("qt").alias("ordered"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
    )
    supplied = (
        lots.filter("qt >= 0").groupBy(*crop_key).agg(F.sum("qt").alias("supply"))
    )
    combined = with_product(
        ordered.unionByName(supplied, allowMissingColumns=True),
        "product",
        checkpoint(matches),
    )
    return (
        combined.filter("product_id IS NOT NULL")
        .groupBy(
            "delivery_date", "product_id", "product", name_key("unit").alias("_unit")
        )
        .agg(
            F.max_by(
                F.lower(F.trim("unit")), F.struct("ordered", "supply", "unit")
            ).alias("unit"),
            F.coalesce(F.sum("ordered"), F.lit(0))
            .cast("decimal(22,1)")
            .alias("ordered"),
            F.sum("supply").cast("decimal(22,1)").alias("supply"),
            F.min("lowest_price").alias("lowest_price"),
            F.max("highest_price").alias("highest_price"),
        )
        .withColumn("shortfall", F.expr("IF(supply >= ordered, 0, ordered - supply)"))
        .drop("_unit")
    )


def _generate_match_candidates(names: DataFrame) -> DataFrame:
    """Return checkpointed ``key, target, rule`` candidates whose target is another known key."""
    with_base_key = names.withColumn("plain", name_key(strip_remarks("name")))
    short_to_full = with_base_key.filter("on_form AND key = plain").select(
        name_key(short_name(F.col("name"))), "key"
    )
    short_names = null_safe_join(
        short_to_full.toDF("key", "target"),
        names.filter("NOT on_form"),
        ["key"],
        "left_semi",
    )
    candidates = (
        _find_remark_candidates(with_base_key)
        .union(_find_typo_candidates(names))
        .union(short_names.withColumn("rule", F.lit("short_name")))
    )
    known_keys = names.select(F.col("key").alias("target"))
    return checkpoint(
        null_safe_join(
            candidates.filter("key != target"), known_keys, ["target"], "left_semi"
        )
    )


def _find_remark_candidates(names: DataFrame) -> DataFrame:
    """Link each key to its ``plain`` key if its qualifier is a known remark, a pack size or common to many crops."""
    base_tokens = tokenise_name(strip_remarks("name"))
    qualifier = F.array_join(
        F.array_except(tokenise_name("name"), base_tokens), " "
    ).alias("addition")
    qualified_names = names.filter("key != plain").select(
        "key", "plain", qualifier, F.get(base_tokens, 0).alias("crop")
    )
    qualified_names = checkpoint(qualified_names)
    crop_counts = qualified_names.groupBy("addition").agg(
        F.count_distinct("crop").alias("n_crops")
    )
    is_known_remark = F.col("addition").rlike(
        rf"\A(?:(?:{'|'.join(REMARK_PHRASES)}|{MEASURE_WORD}|[\d.,/]+)\b ?)*+\z"
    )
    remarks = null_safe_join(qualified_names, crop_counts, ["addition"]).filter(
        is_known_remark | (F.col("n_crops") >= _MIN_REMARK_CROPS)
    )
    return remarks.select(
        "key", F.col("plain").alias("target"), F.lit("remark").alias("rule")
    )


def _find_typo_candidates(names: DataFrame) -> DataFrame:
    """Generate candidate targets for each key by replacing one rare token with a frequent token one edit away."""
    tokens = names.select("key", "n_uses", tokenise_name("name").alias("words"))
    tokens = checkpoint(
        tokens.select("*", F.posexplode("words").alias("place", "text")).filter(
            "text NOT RLIKE '[0-9]'"
        )
    )
    vocab = checkpoint(
        tokens.groupBy("text")
        .agg(F.sum("n_uses").alias("n"))
        .withColumn("id", F.xxhash64("text"))
    )
    pairs = find_one_edit_pairs(vocab.withColumn("block", F.lit(0)), ["block"])
    symmetric_pairs = pairs.union(pairs.select("id_b", "id_a"))
    token_pairs = symmetric_pairs.join(vocab.toDF("text", "n", "id_a"), "id_a").join(
        vocab.toDF("meant", "m", "id_b"), "id_b"
    )
    typos = token_pairs.filter(
        (F.length("meant") >= _MIN_TYPO_LETTERS)
        & (F.col("m") >= _MIN_TYPO_RATIO * F.col("n"))
    )
    corrected = F.transform(
        "words",
        lambda token, i: F.when(i == F.col("place"), F.col("meant")).otherwise(token),
    )
    return null_safe_join(tokens, typos, ["text"]).select(
        "key", F.array_join(corrected, ""), F.lit("typo")
    )


def _drop_co_occurring_candidates(
    candidates: DataFrame, offers: DataFrame
) -> DataFrame:
    """Drop candidates that, on most of their forms, co-occur with their target or another candidate for that target."""
    group_members = (
        candidates.select("key", "target")
        .union(candidates.select("target", "target"))
        .distinct()
    )
    # Each window partition is bounded by the size of a single form.
    co_occurs = F.count("*").over(Window.partitionBy("target", "round_id")) > 1
    occurrences = (
        null_safe_join(offers, group_members, ["key"])
        .distinct()
        .withColumn("has_company", co_occurs)
    )
    conflict_flags = occurrences.groupBy("key", "target").agg(
        (2 * F.count_if("has_company") > F.count("*")).alias("apart")
    )
    return null_safe_join(
        candidates, conflict_flags.filter("apart"), ["key", "target"], "left_anti"
    )


def _select_best_links(candidates: DataFrame) -> DataFrame:
    """Select each key's target by its highest-priority rule, dropping keys where that rule yields multiple targets."""
    by_rule = candidates.groupBy("key", "rule").agg(
        F.min("target").alias("target"), F.max("target").alias("last")
    )
    best = F.min_by(
        F.struct("rule", "target", "last"),
        F.array_position(F.lit(list(MATCH_RULES)), F.col("rule")),
    )
    return (
        by_rule.groupBy("key")
        .agg(best.alias("best"))
        .select("key", "best.*")
        .filter("target = last")
        .drop("last")
    )


def _resolve_canonical_products(names: DataFrame, links: DataFrame) -> DataFrame:
    """Map each key to its match ``rule`` and its connected component's canonical product (null for non-products)."""
    nodes = null_safe_join(names, links, ["key"], "left").withColumn(
        "id", F.xxhash64("key")
    )
    edges = links.select(
        *(F.xxhash64(column).alias(column) for column in ("key", "target"))
    )
    nodes = checkpoint(with_component_id(nodes, "id", edges, "family"))
    product = F.struct(
        F.shiftrightunsigned("id", 1).alias("product_id"),
        strip_offer("name").alias("product"),
    )
    canonical_product = F.max_by(product, F.struct(F.isnull("rule"), "n_uses", "key"))
    products = nodes.groupBy("family").agg(
        F.when(F.bool_or("is_goods"), canonical_product).alias("leading")
    )
    return null_safe_join(nodes, products, ["family"]).select(
        "key", "rule", "leading.*"
    )
