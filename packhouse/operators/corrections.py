"""Corrections to printed bills: detect slips outdated by a new download and compute billing adjustments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import broadcast_if_small
from packhouse.form import Basket
from packhouse.functions.baskets import basket_name
from packhouse.functions.sums import round_to_cents
from packhouse.models.intended_quantities import HIGH_CONFIDENCE_BASES
from packhouse.operators.slips import CONTACT_LINES, CUSTOMER_KEY

_LINE_COMPARISON_COLUMNS = (*CUSTOMER_KEY, "produto", "medida", "preco", "qt")


def find_changed_slips(
    old_slips: DataFrame,
    old_lines: DataFrame,
    new_slips: DataFrame,
    new_lines: DataFrame,
) -> DataFrame:
    """Return customers whose slip differs between two snapshots of the same rounds, with both amounts.

    ``change`` is ``new``, ``cancelled``, ``order`` (different products, quantities or prices) or ``contact``.
    Line ordering is ignored.
    """
    changed_lines = (
        old_lines.select(*_LINE_COMPARISON_COLUMNS, F.lit(-1).alias("side"))
        .union(new_lines.select(*_LINE_COMPARISON_COLUMNS, F.lit(1)))
        .groupBy(*_LINE_COMPARISON_COLUMNS)
        .agg((F.sum("side") != 0).alias("lines_differ"))
        .filter("lines_differ")
    )
    printed_fields = F.struct(*CONTACT_LINES, round_to_cents("total").alias("amount"))
    comparison_rows = _union_by_name(
        old_slips.select(*CUSTOMER_KEY, printed_fields.alias("old")),
        new_slips.select(*CUSTOMER_KEY, printed_fields.alias("new")),
        changed_lines.select(*CUSTOMER_KEY, "lines_differ"),
    )
    change_type = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "cancelled")
        .when(F.col("lines_differ"), "order")
        .when(F.col("old") != F.col("new"), "contact")
    )
    return (
        comparison_rows.groupBy(*CUSTOMER_KEY)
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "lines_differ")))
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .selectExpr(
            *CUSTOMER_KEY,
            "change",
            "old.amount AS old_amount",
            "new.amount AS new_amount"
        )
    )


def bill_corrections(
    offered_lines: DataFrame,
    duplicates: DataFrame,
    intended_quantities: DataFrame,
    unknown_baskets: DataFrame,
    baskets: Sequence[Basket],
) -> DataFrame:
    """Return one row per line that needs a quantity correction, with the ``amount`` to add to its bill.

    Lines from duplicate submissions are only refunded, regardless of other issues, so nothing is
    adjusted twice. An unknown basket choice is billed as 0 of every basket; the likely one is corrected to 1.
    A quantity is adjusted only if the customer's answer is unambiguous. Low-confidence and unparsed answers
    are reported as ``unclear_quantity`` with their ``basis`` and a null amount, for manual follow-up.
    """
    quantity_issues = intended_quantities.filter(
        F.expr("qt IS DISTINCT FROM intended_qt")
        | ~F.col("basis").isin(*HIGH_CONFIDENCE_BASES)
    )
    map_entry = F.struct("item_no", F.struct("intended_qt", "basis"))
    intended_by_item = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("item_no"), map_entry))
    )
    issues_by_response = (
        _union_by_name(
            duplicates.select("response_id", "original_id"),
            quantity_issues.select("response_id", "item_no", "intended_qt", "basis"),
            unknown_baskets.select("response_id", "likely_basket"),
        )
        .groupBy("response_id")
        .agg(
            F.max("original_id").alias("original_id"),
            intended_by_item.alias("meant"),
            F.max("likely_basket").alias("basket"),
        )
    )

    def build_correction(reason: str, quantity: Column, basis: Column) -> Column:
        corrected_qt = quantity.cast("decimal(12,3)").alias("corrected_qt")
        return F.struct(
            F.lit(reason).alias("reason"),
            corrected_qt,
            basis.cast("string").alias("basis"),
        )

    inferred = F.try_element_at("meant", "item_no")
    quantity = inferred["intended_qt"]
    basis = inferred["basis"]
    correction = (
        F.when(
            F.isnotnull("original_id"),
            build_correction("double_submission", F.lit(0), F.lit(None)),
        )
        .when(
            basis.isin(*HIGH_CONFIDENCE_BASES),
            build_correction("misread_quantity", quantity, basis),
        )
        .when(basis.isNotNull(), build_correction("unclear_quantity", quantity, basis))
        .when(
            F.col("basket") == basket_name(baskets),
            build_correction("uncharged_basket", F.lit(1), F.lit(None)),
        )
    )
    is_unclear = F.col("reason") == "unclear_quantity"
    amount = (
        (F.col("corrected_qt") - F.coalesce("qt", F.lit(0))) * F.col("preco")
    ).cast("decimal(25,3)")
    return (
        offered_lines.join(
            broadcast_if_small(checkpoint(issues_by_response)), "response_id"
        )
        .select("*", F.inline(F.array(correction)))
        .filter(
            is_unclear
            | F.expr("reason IS NOT NULL AND qt IS DISTINCT FROM corrected_qt")
        )
        .withColumn("amount", F.when(~is_unclear, amount))
        .select(
            "response_id",
            "item_no",
            *CUSTOMER_KEY,
            "product",
            "reason",
            "basis",
            "qt",
            "corrected_qt",
            "amount"
        )
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
