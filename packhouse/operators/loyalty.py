"""Customer loyalty metrics: cohort retention and recency, frequency and monetary (RFM) scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.ordering import sort_and_checkpoint, with_running_sum
from packhouse.operators.sales import with_delivery_month

_TOP_SCORE = 5


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Compute month-by-month retention for each hub's monthly cohorts of new customers.

    Each window partition and collected list holds at most one entry per month or per pair of months.
    """
    cohort_key = ("hub_id", "cohort_month")
    active_counts = (
        with_delivery_month(purchases.filter("nome IS NOT NULL"))
        .select("hub_id", "nome", "delivery_month")
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("delivery_month").over(Window.partitionBy("hub_id", "nome")),
        )
        .groupBy(*cohort_key, "delivery_month")
        .count()
    )
    active_by_age = F.map_from_entries(
        F.collect_list(F.struct(_cohort_age("delivery_month"), "count"))
    )
    return (
        active_counts.withColumn(
            "last_month", F.max("delivery_month").over(Window.partitionBy("hub_id"))
        )
        .groupBy(*cohort_key, "last_month")
        .agg(active_by_age.alias("active"))
        .withColumn(
            "months_since", F.explode(F.sequence(F.lit(0), _cohort_age("last_month")))
        )
        .withColumns(
            {
                "cohort_size": F.expr("active[0]"),
                "n_active": F.expr("coalesce(active[months_since], 0)"),
            }
        )
        .selectExpr(
            *cohort_key,
            "months_since",
            "cohort_size",
            "n_active",
            "n_active / cohort_size AS retention",
        )
    )


def customer_value(purchases: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer name, each with an exact quintile score from 1 to 5."""
    by_name = checkpoint(
        purchases.groupBy("nome").agg(
            F.max("delivery_date").alias("last_date"),
            F.count_distinct("round_id").alias("n_rounds"),
            F.sum("total").alias("spend"),
        )
    )
    last_delivery = F.lit(by_name.agg(F.max("last_date")).first()[0]).cast("date")
    days_since = F.datediff(last_delivery, "last_date").alias("days_since")
    customers = by_name.filter("nome IS NOT NULL").select(
        "nome", days_since, "n_rounds", "spend"
    )
    metrics = {
        "recency_score": -F.col("days_since"),
        "frequency_score": F.col("n_rounds"),
        "spend_score": F.col("spend"),
    }
    return customers.withColumns(_quintile_scores(customers, metrics))


def _cohort_age(month_column: str) -> Column:
    return F.months_between(month_column, "cohort_month").cast("int")


def _quintile_scores(df: DataFrame, metrics: dict[str, Column]) -> dict[str, Column]:
    """Build a quintile score expression for each metric, based on the share of rows with a strictly lower value.

    Only the minimum value for each score is collected to the driver, at most five values per metric.
    """
    histogram = (
        df.select(
            *(
                metric.cast("decimal(35,3)").alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    score = F.expr(f"1 + {_TOP_SCORE} * (running - count) DIV overall").alias("score")
    cumulative_counts = with_running_sum(
        sort_and_checkpoint(histogram, ["merit", "value"]), ["merit"], "count"
    )
    thresholds = cumulative_counts.groupBy("merit", score).agg(F.min("value")).collect()
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, quintile, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, quintile).otherwise(
            scores[name]
        )
    return scores
