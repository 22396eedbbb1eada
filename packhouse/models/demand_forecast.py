"""Per-product demand forecasting for each hub's next round.

    forecast = expected responses x orders per response x price effect x quantity per order

Every factor is estimated from the training rounds only. A hub's order rate for a product is shrunk
towards that product's rate across all hubs, which also handles products that are new to the hub.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.models.holdout import with_rounds_to_test
from packhouse.operators.demand import GOODS_KEY, SERIES_KEY, series_window

# Weight of the prior (the product's overall order rate), as an equivalent number of the hub's own responses.
_PRIOR_RESPONSES = 50.0
# Exponential decay factor per round, used when estimating a hub's number of responses.
_ROUND_DECAY = 0.9
# Shrinks the price and promotion coefficients towards zero when there is little evidence for them.
_RIDGE_PENALTY = 1.0
# The median minimises absolute error, and a Poisson count's median is about this far below its mean.
_MEDIAN_SHIFT = 1 / 6


def forecast_demand(demand: DataFrame) -> DataFrame:
    """Return the forecast, actual and baseline (last sold) quantities for every offer in a test round."""
    features = checkpoint(_with_history_features(_with_training_columns(demand)))
    history = features.filter("NOT is_test")
    price_effect = _price_effect(history)

    # Weight rounds by the square root of their size, so one holiday round does not dominate every hub's rates. Geometric
    # means stop a misparsed quantity such as "300g", or an outlier response count, from inflating later forecasts.
    weight = F.sqrt("responses")
    prior_aggs = [
        (F.sum(F.col("orders") / weight) / F.sum(weight)).alias("usual_rate"),
        _geometric_mean(
            F.expr("try_divide(double(qt), n_orders)"), F.col("orders") / weight
        ).alias("order_size"),
    ]
    global_priors = {
        name: value or 0.0
        for name, value in history.agg(*prior_aggs).first().asDict().items()
    }
    by_product = history.groupBy(*GOODS_KEY).agg(*prior_aggs)
    by_hub = history.groupBy("hub_id").agg(
        _geometric_mean(
            F.col("responses"), F.pow(_ROUND_DECAY, "rounds_to_test")
        ).alias("turnout")
    )
    by_series = history.groupBy(*SERIES_KEY).agg(
        F.sum("orders").alias("ordered"),
        F.sum(F.col("responses") * price_effect).alias("exposure"),
    )

    offers = features.filter("is_test")
    for stats, join_keys in (
        (by_series, SERIES_KEY),
        (by_product, GOODS_KEY),
        (by_hub, ["hub_id"]),
    ):
        offers = null_safe_join(offers, stats, join_keys, "left")
    offers = offers.fillna(global_priors).fillna(0, ["ordered", "exposure", "turnout"])
    smoothed_rate = (F.col("ordered") + _PRIOR_RESPONSES * F.col("usual_rate")) / (
        F.col("exposure") + _PRIOR_RESPONSES
    )
    n_orders = F.greatest(
        F.col("turnout") * smoothed_rate * price_effect - _MEDIAN_SHIFT, F.lit(0.0)
    )
    forecast = F.round(n_orders * F.col("order_size"), 2).alias("forecast_qt")
    return offers.select(
        "round_id",
        *GOODS_KEY,
        "hub_id",
        F.col("qt").alias("actual_qt"),
        "baseline_qt",
        forecast
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of a naive baseline that repeats the last sold quantity."""
    return forecast.selectExpr(
        "count(*) AS n_offers",
        "sum(abs(forecast_qt - actual_qt)) AS forecast_error",
        "double(sum(abs(baseline_qt - actual_qt))) AS baseline_error",
    )


def _with_training_columns(demand: DataFrame) -> DataFrame:
    """Flag the test rows and add the ``responses`` and ``orders`` training columns, which are null for test rows."""
    return (
        with_rounds_to_test(demand.drop("moving_qt"))
        .withColumn("is_test", F.col("rounds_to_test").eqNullSafe(0))
        .withColumn(
            "responses", F.when(~F.col("is_test"), F.col("n_responses").cast("double"))
        )
        .withColumn("orders", F.when(~F.col("is_test"), F.col("n_orders")))
    )


def _with_history_features(df: DataFrame) -> DataFrame:
    """Add price and promotion deviations from the series' training mean, the baseline quantity and the expected orders."""
    window = Window.partitionBy(*SERIES_KEY)

    def subtract_training_mean(value: Column) -> Column:
        return F.coalesce(
            value - F.avg(F.when(~F.col("is_test"), value)).over(window), F.lit(0.0)
        )

    return df.withColumns(
        {
            "baseline_qt": F.coalesce(F.lag("qt").over(series_window()), F.lit(0)),
            # tanh barely affects typical changes but bounds the effect of a mistyped price.
            "price_change": F.tanh(subtract_training_mean(F.log("preco"))),
            "promo_change": subtract_training_mean(F.col("promo").cast("double")),
            "usual_orders": F.col("responses")
            * F.sum("orders").over(window)
            / F.sum("responses").over(window),
        }
    )


def _price_effect(history: DataFrame) -> Column:
    """Fit the price and promotion effects by weighted least squares and return them as a multiplier on orders."""
    features = [F.col("price_change"), F.col("promo_change")]
    weight = F.col("usual_orders")
    log_ratio = F.log((F.col("orders") + 0.5) / (weight + 0.5))
    sums = history.agg(
        *(
            F.sum(weight * left * right)
            for left in features
            for right in (*features, log_ratio)
        )
    ).first()
    moments = np.array([value or 0.0 for value in sums]).reshape(len(features), -1)
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
    ).round(6)
    return F.exp(
        sum(
            float(coef) * feature
            for coef, feature in zip(coefficients, features, strict=True)
        )
    )


def _geometric_mean(value: Column, weight: Column) -> Column:
    return F.exp(F.try_divide(F.sum(weight * F.log(value)), F.sum(weight)))
