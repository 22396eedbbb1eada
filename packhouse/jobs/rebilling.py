"""Preview how a hub's custom form settings would change the bills for its downloaded sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse import form
from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.operators import downloads
from packhouse.operators.slips import CUSTOMER_KEY
from packhouse.operators.totals import sum_lines
from packhouse.order_book import Forms, OrderBook


def find_changed_bills(
    exports: DataFrame, forms: Forms, settings: form.Settings
) -> DataFrame:
    """Return the bills that would be ``added``, ``dropped`` or ``changed`` if ``settings`` replaced ``forms.settings``.

    Settings only affect which download a round uses and its basket prices, so rounds unaffected by both are not priced.
    """
    settings_by_side = {"old": forms.settings, "new": settings}
    latest = {
        side: downloads.materialize_latest_downloads(
            downloads.validate_exports(exports, forms.rounds, side_settings)
        )
        for side, side_settings in settings_by_side.items()
    }
    old_ids, new_ids = (
        latest[side].selectExpr("round_id", "layout", f"export_id AS {side}_export_id")
        for side in settings_by_side
    )
    may_differ = F.expr("old_export_id IS DISTINCT FROM new_export_id") | (
        F.col("layout") == form.BASKET_LAYOUT
    )
    affected = checkpoint(
        old_ids.join(new_ids, ["round_id", "layout"], "full").filter(may_differ)
    )

    def compute_bills(side: str) -> DataFrame:
        rounds = latest[side].join(affected, "round_id", "left_semi")
        sums = sum_lines(
            OrderBook.from_downloads(
                exports, rounds, forms.baskets, settings_by_side[side]
            ).lines,
            CUSTOMER_KEY,
        )
        return sums.select(
            F.struct(*CUSTOMER_KEY).alias("customer"), F.struct("total").alias(side)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when(F.expr("old.total IS DISTINCT FROM new.total"), "changed")
    )
    totals = [
        F.col(f"{side}.total").alias(f"{side}_total") for side in settings_by_side
    ]
    diff = (
        compute_bills("old")
        .join(compute_bills("new"), "customer", "full")
        .select("customer.*", change_type.alias("change"), *totals)
    )
    return null_safe_join(
        diff.filter("change IS NOT NULL"), affected, ["round_id"]
    ).select(
        *CUSTOMER_KEY,
        "change",
        "old_export_id",
        "new_export_id",
        "old_total",
        "new_total",
    )
