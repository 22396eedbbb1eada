"""Data quality checks that detect incorrect or missing amounts before slips are issued."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.distributed.ordering import sort_and_checkpoint, with_running_sum
from packhouse.form import BASKET_LAYOUT, CURRENCY_PREFIX, Basket
from packhouse.functions.headers import has_unit
from packhouse.functions.quantities import says_half
from packhouse.functions.sums import sum_or_zero, round_to_cents
from packhouse.operators.pricing import RESPONSE_KEY
from packhouse.operators.slips import CUSTOMER_KEY
from packhouse.operators.totals import PRODUCT_KEY


def unpriced_lines(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return lines with a null total, with the ``reason``, phone number and count of priced lines they block."""
    reason = (
        F.when(~F.col("listed"), "not_in_catalog")
        .when(F.isnull("preco"), "no_price")
        .otherwise("no_quantity")
    )
    # Count each customer's priced lines and retain the individual unpriced lines in a single pass.
    line = F.when(
        F.isnull("total"),
        F.struct("response_id", "item_no", "header", "resp", reason.alias("reason")),
    )
    line_counts = checkpoint(
        lines.withColumn("line", line).groupBy(*CUSTOMER_KEY, "line").count()
    )
    priced_counts = line_counts.filter("line IS NULL").select(
        *CUSTOMER_KEY, F.col("count").alias("n_held")
    )
    unpriced = line_counts.filter("line IS NOT NULL").select(*CUSTOMER_KEY, "line.*")
    unpriced_with_phone = unpriced.join(
        responses.select(*RESPONSE_KEY, "celular"), list(RESPONSE_KEY)
    )
    return null_safe_join(
        unpriced_with_phone, priced_counts, CUSTOMER_KEY, "left"
    ).fillna({"n_held": 0})


def compute_median_quantities(
    quantity_counts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median_qt`` per key, weighted by ``count``, without moving a product's lines to one task."""
    histogram = quantity_counts.groupBy(*key, "qt").agg(F.sum("count").alias("count"))
    cumulative_counts = with_running_sum(
        sort_and_checkpoint(histogram, [*key, "qt"]), key, "count"
    )
    lower = F.min(F.when(F.expr("2 * running >= overall"), F.col("qt")))
    upper = F.min(F.when(F.expr("2 * running > overall"), F.col("qt")))
    return cumulative_counts.groupBy(*key).agg(
        ((lower + upper) / 2).cast("decimal(13,2)").alias("median_qt")
    )


def doubtful_quantities(lines: DataFrame, outlier_factor: int = 10) -> DataFrame:
    """Return lines whose quantity the billing rule probably parsed incorrectly, with the ``reason``."""
    product_key = ["produto", "medida"]
    answer, quantity = F.col("resp"), F.col("qt")
    text_reason = (
        F.when(answer.rlike(r"\d") & says_half(answer), "half_with_digits")
        .when(answer.rlike(r"\d\D++\d"), "joined_digits")
        .when(answer.rlike(r"-\d"), "negative")
    )
    outlier_reason = F.when(
        quantity > outlier_factor * F.greatest("median_qt", F.lit(1)), "outlier"
    )
    # Count the quantities and retain the individual suspect lines in a single pass.
    is_suspect = text_reason.isNotNull() | (quantity > outlier_factor)
    line = F.when(
        is_suspect, F.struct("response_id", "item_no", "round_id", "resp", "total")
    )
    eligible_lines = lines.filter("qt IS NOT NULL AND NOT is_pulp").withColumn(
        "line", line
    )
    quantity_counts = checkpoint(
        eligible_lines.groupBy(*product_key, "qt", "line").count()
    )
    suspect_lines = quantity_counts.filter("line IS NOT NULL").select(
        *product_key, "qt", "line.*"
    )
    return (
        null_safe_join(
            suspect_lines,
            compute_median_quantities(quantity_counts, product_key),
            product_key,
            "left",
        )
        .withColumn("reason", F.coalesce(text_reason, outlier_reason))
        .filter("reason IS NOT NULL")
        .select(
            "response_id",
            "item_no",
            "round_id",
            "resp",
            "qt",
            "total",
            "median_qt",
            "reason",
        )
    )


def header_defects(items: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one row per item and header defect, with the number of affected answers."""
    listed, price = F.col("listed"), F.col("preco")
    defect_rules = {
        "excluded": ~listed & F.col("header").contains(CURRENCY_PREFIX.strip()),
        "no_price": listed & price.isNull(),
        "zero_price": price == 0,
        "no_unit": price.isNotNull() & ~F.col("is_basket") & ~has_unit("label"),
        "repeated": F.col("item_no") > F.col("first_item_no"),
    }
    defect_col = F.explode(
        F.array(
            *(F.when(condition, defect) for defect, condition in defect_rules.items())
        )
    )
    answer_counts = answers.groupBy("round_id", "item_no").count()
    return (
        items.withColumn(
            "first_item_no",
            F.min("item_no").over(Window.partitionBy("round_id", "header")),
        )
        .select("round_id", "item_no", defect_col.alias("defect"), "header")
        .filter("defect IS NOT NULL")
        .join(answer_counts, ["round_id", "item_no"], "left")
        .select(
            "round_id",
            "item_no",
            "defect",
            "header",
            F.coalesce("count", F.lit(0)).alias("n_answers"),
        )
    )


def find_unknown_baskets(
    responses: DataFrame, rounds: DataFrame, baskets: Sequence[Basket]
) -> DataFrame:
    """Return basket choices that match no known basket and are not billed, with the likely intended basket."""
    choice = F.col("cesta")
    name_matches = [
        F.when(F.lower(choice).contains(F.lower(F.lit(b.short_name))), b.name)
        for b in baskets
    ]
    mentioned_baskets = F.array_compact(F.array(*name_matches).cast("array<string>"))
    unmatched = responses.filter(
        choice.isNotNull() & ~choice.isin([basket.choice_text for basket in baskets])
    )
    basket_rounds = rounds.filter(F.col("layout") == BASKET_LAYOUT).select("round_id")
    return null_safe_join(unmatched, basket_rounds, ["round_id"], "left_semi").select(
        "response_id",
        "round_id",
        "nome",
        "cesta",
        F.size(mentioned_baskets).cast("bigint").alias("n_mentioned"),
        F.when(F.size(mentioned_baskets) == 1, F.get(mentioned_baskets, 0)).alias(
            "likely_basket"
        ),
    )


def report_reconciliation(lines: DataFrame) -> DataFrame:
    """Reconcile each round's exact total with the printed slip lines, customer report and product report.

    Grouping sets compute the rows of both reports in a single pass over the lines.
    """
    report_rows = (
        lines.withColumn("printed", F.round("total", 2))
        .groupingSets([CUSTOMER_KEY, PRODUCT_KEY], "nome", *PRODUCT_KEY)
        .agg(
            (F.grouping("nome") == 0).alias("is_customer"),
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("total")).alias("n_unpriced"),
            F.sum("total").alias("exact"),
            F.sum("printed").alias("printed"),
        )
    )
    is_customer = F.col("is_customer")
    is_void = F.col("n_unpriced") > 0
    amount = F.when(~is_void, F.round("exact", 2))
    return report_rows.groupBy("round_id").agg(
        F.sum(F.when(is_customer, F.col("n_lines"))).alias("n_lines"),
        F.sum(F.when(is_customer, F.col("n_unpriced"))).alias("n_unpriced"),
        sum_or_zero(F.when(is_customer, F.col("exact")))
        .cast("decimal(35,3)")
        .alias("exact_total"),
        round_to_cents(sum_or_zero(F.when(is_customer, F.col("printed")))).alias(
            "printed_lines"
        ),
        round_to_cents(sum_or_zero(F.when(is_customer, amount))).alias(
            "printed_customers"
        ),
        round_to_cents(sum_or_zero(F.when(~is_customer, amount))).alias(
            "printed_products"
        ),
        F.count_if(is_customer & is_void).alias("void_customers"),
        F.count_if(~is_customer & is_void).alias("void_products"),
    )
