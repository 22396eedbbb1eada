"""Product recommendations from the next order form for each known customer.

A product's score is the number of previous rounds in which the customer bought it, smoothed with
pseudo-counts at the hub's average purchase rate. Products are therefore ranked by the customer's own
purchase history where it exists, and by popularity otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.models.holdout import with_rounds_to_test

_SMOOTHING_ROUNDS = 2


def recommend_products(
    calendar: DataFrame, offers: DataFrame, purchases: DataFrame, top_k: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's top-k products for the test round, and one row of model and baseline hit counts.

    The baseline recommends the hub's best sellers to everyone. Only best sellers and a customer's previous
    purchases can rank in the top k, so no other candidates are generated.
    """
    rounds_with_offers = calendar.join(
        offers.select("round_id").distinct(), "round_id", "left_semi"
    )
    eligible_rounds = checkpoint(with_rounds_to_test(rounds_with_offers)).dropna()
    is_training = F.col("rounds_to_test") > 0
    purchase_stats = checkpoint(
        null_safe_join(
            purchases,
            eligible_rounds.select("round_id", "rounds_to_test"),
            ["round_id"],
        )
        .groupBy("hub_id", "nome", "product", "rounds_to_test")
        .count()
        .groupBy("hub_id", "nome", "product")
        .agg(
            F.count_if(is_training).alias("n_rounds"),
            F.sum(F.when(is_training, F.col("count")).otherwise(0)).alias("n_lines"),
            F.bool_or(~is_training).alias("bought"),
        )
    )
    popularity = checkpoint(
        _compute_popularity(eligible_rounds, offers, purchase_stats, top_k)
    )

    customers = (
        purchase_stats.filter("nome IS NOT NULL AND n_rounds > 0")
        .select("hub_id", "nome")
        .distinct()
    )
    personal_candidates = null_safe_join(
        purchase_stats.filter("nome IS NOT NULL"), popularity, ["hub_id", "product"]
    ).drop("n_lines")
    popular_candidates = null_safe_join(
        customers, popularity.filter("best_seller"), ["hub_id"]
    ).withColumn("suggested", F.lit(True))
    # Each window partition is bounded by the number of products on one form.
    score = F.coalesce("n_rounds", F.lit(0)) + _SMOOTHING_ROUNDS * F.col("rate")
    rank = F.row_number().over(
        Window.partitionBy("hub_id", "nome").orderBy(score.desc(), "product")
    )
    ranked = checkpoint(
        personal_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy("hub_id", "nome", "product", "rate", "best_seller")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("n_rounds", "bought", "suggested")
            )
        )
        .filter("n_rounds > 0 OR suggested")
        .fillna({"bought": False})
        .withColumn("place", rank)
        .filter((F.col("place") <= top_k) | F.col("best_seller"))
    )
    metrics = ranked.selectExpr(
        "count_if(place = 1) AS n_customers",
        f"count_if(bought AND place <= {top_k}) AS hits",
        "count_if(bought AND best_seller) AS baseline_hits",
    )
    return (
        ranked.filter(F.col("place") <= top_k).select(
            "hub_id", "nome", "place", "product", "bought"
        ),
        metrics,
    )


def _compute_popularity(
    eligible_rounds: DataFrame, offers: DataFrame, purchase_stats: DataFrame, top_k: int
) -> DataFrame:
    """Return each test round's products with their historical order lines per response and a best-seller flag."""
    test_offers = offers.join(
        eligible_rounds.filter("rounds_to_test = 0"), "round_id", "left_semi"
    ).select("hub_id", "product")
    sales = purchase_stats.groupBy("hub_id", "product").agg(
        F.sum("n_lines").alias("sold")
    )
    response_counts = (
        eligible_rounds.filter("rounds_to_test > 0")
        .groupBy("hub_id")
        .agg(F.sum("n_responses").alias("n_responses"))
    )
    rank = F.row_number().over(
        Window.partitionBy("hub_id").orderBy(F.desc("sold"), "product")
    )
    return (
        test_offers.distinct()
        .join(sales, ["hub_id", "product"], "left")
        .fillna({"sold": 0})
        .join(response_counts, "hub_id")
        .select(
            "hub_id",
            "product",
            F.expr("sold / n_responses AS rate"),
            (rank <= top_k).alias("best_seller"),
        )
    )
