"""Inference of the quantity a customer intended to order, in the item's unit of sale.

Each answer is parsed first. Ambiguities are then resolved from all other answers for the same product:
the unit of sale when the header is unclear, the more likely of two amounts, and the most common amount,
which is imputed for a bare "sim" (yes) and used to infer that a bare 300 means grams. An explicit amount
is never overridden, and an answer with any unparseable content yields no quantity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join, broadcast_if_small
from packhouse.functions import amounts
from packhouse.functions.cells import evaluate_once
from packhouse.operators.demand import GOODS_KEY

# Basis values for which the answer itself determines the quantity. All others are heuristic.
HIGH_CONFIDENCE_BASES = ("stated", "converted", "refused")

# Amounts of at least this multiple of the product's most common amount are flagged as unusual.
_OUTLIER_THRESHOLD = 100


def infer_intended_quantities(offered_lines: DataFrame) -> DataFrame:
    """Return every free-text order line with its billed quantity, ``intended_qt``, ``basis`` and ``overcharge``.

    The high-confidence bases are ``stated``, ``converted`` (from another unit) and ``refused``; only these get an
    overcharge. The heuristic bases are ``likelier`` (of two amounts), ``grams`` (a large bare number), ``packs`` (pieces,
    dozens or another pack type, treated as the item's own packs) and ``usual``. Lines with basis ``unknown`` have no
    quantity. ``unusual`` flags a very large amount. Each distinct answer is parsed once per product.
    """
    lines = offered_lines.filter("NOT is_pulp AND NOT is_basket")
    keys = (*GOODS_KEY, "resp")
    quantities = _resolve_quantities(
        checkpoint(
            _convert_to_item_units(checkpoint(_read(lines.groupBy(*keys).count())))
        )
    )
    difference = (F.col("total") - F.col("intended_qt") * F.col("preco")).cast(
        "decimal(25,3)"
    )
    overcharge = F.when(F.col("basis").isin(*HIGH_CONFIDENCE_BASES), difference).alias(
        "overcharge"
    )
    return null_safe_join(
        lines, broadcast_if_small(checkpoint(quantities)), keys, "left"
    ).select(
        "response_id",
        "item_no",
        "round_id",
        *keys,
        "qt",
        "intended_qt",
        "basis",
        "unusual",
        overcharge,
    )


def _read(answers: DataFrame) -> DataFrame:
    answer = F.col("answer")
    kind = (
        F.when(amounts.is_refusal(answer), "refusal")
        .when(amounts.is_affirmative(answer), "yes")
        .when(amounts.counts_product(answer), "pieces")
        .when(F.col("core").rlike(r"\A\d+\z"), "bare number")
    )
    return (
        answers.withColumns(
            {
                "answer": amounts.normalise_numbers("resp"),
                "header": amounts.normalise_numbers("unit"),
            }
        )
        .withColumn("answer", amounts.mask_item_terms(answer, "product", "unit"))
        .withColumn("core", amounts.strip_filler(answer))
        .withColumn("terms", evaluate_once(amounts.split_terms(F.col("core"))))
        .withColumn("stated", evaluate_once(amounts.parse_amount(F.col("terms"))))
        .select(
            *answers.columns,
            "stated.*",
            kind.alias("kind"),
            amounts.parse_sale_unit(F.col("header")).alias("header"),
        )
    )


def _convert_to_item_units(answers: DataFrame) -> DataFrame:
    """Convert amounts to the item's unit of sale. Amounts in an incompatible unit become null."""
    stated_unit = F.col("measure")
    sale_unit = F.coalesce("header.measure", "usual", amounts.measure(amounts.COUNT, 1))
    pack_size = F.col("header.amount")
    conversion_factor = (
        F.when(stated_unit.isNull(), 1.0)
        .when(
            stated_unit.dimension == sale_unit.dimension,
            F.try_divide(
                stated_unit.size, sale_unit.size * F.coalesce(pack_size, F.lit(1))
            ),
        )
        .when(
            (stated_unit.dimension == amounts.COUNT)
            & (pack_size.isNotNull() | amounts.is_pack(sale_unit)),
            stated_unit.size,
        )
        .when(amounts.is_pack(stated_unit) & pack_size.isNotNull(), 1.0)
    )
    # Pack conversions can be ambiguous: six tomatoes may not mean six trays, and a box of honey may not mean one jar.
    is_piece_count = (stated_unit.size != 1) | F.col("kind").eqNullSafe("pieces")
    is_pack_mismatch = F.when(
        stated_unit.dimension == amounts.COUNT,
        is_piece_count & ~amounts.is_single_piece_pack(sale_unit),
    ).otherwise(stated_unit.dimension != F.col("header.pack"))
    grams_per_unit = F.when(
        stated_unit.isNull() & (sale_unit.dimension == amounts.MASS),
        sale_unit.size * F.coalesce(pack_size, F.lit(1)),
    )
    return null_safe_join(
        answers, _mode_per_product(answers, "measure"), GOODS_KEY, "left"
    ).select(
        *GOODS_KEY,
        "resp",
        "count",
        "kind",
        (F.col("amount") * conversion_factor).alias("amount"),
        (F.col("alternative") * conversion_factor).alias("alternative"),
        (conversion_factor != 1).alias("converted"),
        ((stated_unit.dimension != sale_unit.dimension) & is_pack_mismatch).alias(
            "taken_for_packs"
        ),
        F.try_divide("amount", grams_per_unit).alias("if_grams"),
    )


def _resolve_quantities(answers: DataFrame) -> DataFrame:
    unambiguous = answers.filter("amount > 0 AND alternative IS NULL")
    amount_counts = unambiguous.groupBy(*GOODS_KEY, "amount").agg(F.sum("count"))
    enriched = null_safe_join(
        answers, _mode_per_product(unambiguous, "amount"), GOODS_KEY, "left"
    ).fillna({"usual": 1.0})
    for column in ("amount", "alternative"):
        enriched = null_safe_join(
            enriched,
            amount_counts.toDF(*GOODS_KEY, column, f"n_{column}"),
            [*GOODS_KEY, column],
            "left",
        )

    kind = F.col("kind")
    amount = F.col("amount")
    threshold = _OUTLIER_THRESHOLD * F.col("usual")
    likelier_amount = F.expr(
        "IF(coalesce(n_alternative, 0) > coalesce(n_amount, 0), alternative, amount)"
    )
    rules = [
        ("refused", kind == "refusal", F.lit(0.0)),
        ("usual", kind == "yes", F.col("usual")),
        (
            "grams",
            (kind == "bare number")
            & (amount >= threshold)
            & (F.col("if_grams") < threshold),
            F.col("if_grams"),
        ),
        ("likelier", amount.isNotNull() & F.isnotnull("alternative"), likelier_amount),
        ("packs", F.col("taken_for_packs"), amount),
        ("converted", F.col("converted"), amount),
        ("stated", F.lit(True), amount),
    ]
    first_match = F.coalesce(
        *(
            F.when(condition, F.struct(value.alias("qt"), F.lit(basis).alias("basis")))
            for basis, condition, value in rules
        )
    )
    quantity = F.col("reading.qt").try_cast("decimal(12,3)")
    return enriched.withColumn("reading", first_match).select(
        *GOODS_KEY,
        "resp",
        quantity.alias("intended_qt"),
        F.when(quantity.isNull(), "unknown")
        .otherwise(F.col("reading.basis"))
        .alias("basis"),
        F.coalesce(amount >= threshold, F.lit(False)).alias("unusual"),
    )


def _mode_per_product(answers: DataFrame, column: str) -> DataFrame:
    """Return each product's most frequent value of a column as ``usual``, breaking ties by the smallest value."""
    value_counts = answers.groupBy(*GOODS_KEY, column).agg(
        F.sum("count").alias("votes")
    )
    return value_counts.groupBy(*GOODS_KEY).agg(
        F.min_by(column, F.struct(-F.col("votes"), column)).alias("usual")
    )
