"""Prediction of which known customers will order in a hub's next round.

A logistic regression is trained on all rounds before the test round. The features describe a customer's
history as of the start of each round, and the label is whether they ordered in that round.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packhouse.distributed.checkpoints import checkpoint
from packhouse.distributed.joins import null_safe_join
from packhouse.distributed.ordering import sort_and_checkpoint, with_running_sum
from packhouse.models.holdout import with_rounds_to_test

_HISTORY_COLUMNS = ("n_rounds", "rounds_since", "rounds_known")

# Recency, frequency, order rate, and how unlikely the current gap is given that order rate.
_FEATURES = (
    "ln(rounds_since)",
    "ln(n_rounds)",
    "n_rounds / (rounds_known + 1)",
    "ln(1 - (rounds_since - 1) * ln(1 - n_rounds / (rounds_known - rounds_since + 3)))",
)


def predict_reorders(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the reorder probability and actual outcome for each customer name seen at a hub before its test round."""
    examples = _build_examples(responses, with_rounds_to_test(calendar).dropna())
    probability = _fit_reorder_model(examples.filter("cutoff > 0")).alias("probability")
    return examples.filter("cutoff = 0").select(
        "hub_id", "nome", "n_rounds", "rounds_since", "ordered", probability
    )


def evaluate_reorders(predictions: DataFrame) -> DataFrame:
    """Compute mean squared error and ROC AUC for the model and for the constant and recency baselines."""
    label = F.col("ordered").cast("int")
    scores_by_method = {
        "model": F.col("probability"),
        "best_constant": F.lit(predictions.agg(F.avg(label)).first()[0]).cast("double"),
        "recency": 1 / F.col("rounds_since"),
    }
    histogram = (
        predictions.withColumns({"outcome": label, **scores_by_method})
        .unpivot("outcome", list(scores_by_method), "method", "score")
        .groupBy("method", "score")
        .agg(F.sum("outcome").alias("yes"), F.sum(1 - F.col("outcome")).alias("no"))
    )
    return (
        with_running_sum(
            sort_and_checkpoint(histogram, ["method", "score"]), ["method"], "no"
        )
        .groupBy("method")
        .agg(
            F.expr(
                "sum(yes * pow(1 - score, 2) + no * pow(score, 2)) / sum(yes + no) AS mean_squared_error"
            ),
            F.expr(
                "try_divide(sum(yes * (running - no / 2)), sum(yes * double(overall))) AS area_under_roc"
            ),
        )
    )


def _build_examples(responses: DataFrame, eligible_rounds: DataFrame) -> DataFrame:
    """Build one example per customer and round after their first order. ``cutoff`` counts back from the test round."""
    order_history = checkpoint(
        null_safe_join(
            responses.filter("nome IS NOT NULL"),
            eligible_rounds.select("round_id", "hub_id", "rounds_to_test"),
            ["round_id"],
        ).groupBy("hub_id", "nome")
        # The set is bounded by the hub's number of rounds, however many responses a customer submits.
        .agg(F.collect_set("rounds_to_test").alias("visits"))
    )
    return (
        order_history.withColumn(
            "cutoff", F.explode(F.sequence(F.lit(0), F.array_max("visits")))
        )
        .withColumn("seen", F.expr("filter(visits, visit -> visit > cutoff)"))
        .filter("size(seen) > 0")
        .selectExpr(
            "hub_id",
            "nome",
            "cutoff",
            "bigint(size(seen)) AS n_rounds",
            "array_min(seen) - cutoff AS rounds_since",
            "array_max(seen) - cutoff AS rounds_known",
            "array_contains(visits, cutoff) AS ordered",
        )
    )


def _fit_reorder_model(examples: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression. Identical histories form one weighted example."""
    features = [F.expr(feature) for feature in _FEATURES]
    # Slight label smoothing keeps the coefficients finite when all examples have the same outcome.
    smoothed_label = ((F.count_if("ordered") + 0.01) / (F.count("*") + 0.02)).alias(
        "label"
    )
    training = checkpoint(
        examples.groupBy(*_HISTORY_COLUMNS)
        .agg(smoothed_label, F.count("*").alias("weight"))
        .withColumn("features", array_to_vector(F.array(*features)))
    )
    if training.isEmpty():
        return F.lit(0.5)
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3
    ).fit(training)
    terms = (
        round(float(coef), 6) * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
