"""Approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from packhouse.distributed.checkpoints import checkpoint
from packhouse.jobs.history import reach_table
from packhouse.models import intended_quantities as quantities
from packhouse.models.demand_forecast import evaluate_forecast, forecast_demand
from packhouse.models.holdout import write_evaluation
from packhouse.models.recommendations import recommend_products
from packhouse.models.reorder import evaluate_reorders, predict_reorders
from packhouse.models.segments import segment_customers
from packhouse.operators import estimates
from packhouse.operators.demand import round_calendar
from packhouse.order_book import OrderBook, load_responses
from packhouse.plans.outputs import resolve_output_folder
from packhouse.sources.folders import VersionedFolder
from packhouse.sources.tables import Tables


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per product, by month and overall, from stored sketches."""
    table = reach_table(spark, resolve_output_folder(spark, data_dir, output))
    table.write(
        estimates.build_reach_sketches(OrderBook.load(spark, data_dir).purchases)
    )
    sketches = table.read()
    return estimates.estimate_monthly_reach(sketches).unionByName(
        estimates.estimate_reach_between(sketches), allowMissingColumns=True
    )


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per hub and overall."""
    book = OrderBook.load(spark, data_dir)
    return estimates.estimate_order_quantiles(book.orders, book.rounds)


def approx_common_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent answers, as candidates for predefined choices on the form."""
    return estimates.estimate_frequent_answers(OrderBook.load(spark, data_dir).answered)


def demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast demand for each hub's latest round from earlier rounds and write the error metrics."""
    output = resolve_output_folder(spark, data_dir, output)
    forecast = checkpoint(forecast_demand(OrderBook.load(spark, data_dir).demand))
    write_evaluation(evaluate_forecast(forecast), output, "demand_forecast")
    return forecast


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five products from each hub's latest form to every known customer and write the hit metrics."""
    output = resolve_output_folder(spark, data_dir, output)
    book = OrderBook.load(spark, data_dir)
    recommendations, evaluation = recommend_products(
        book.calendar, book.forms.offers, book.purchases
    )
    write_evaluation(evaluation, output, "product_recommendations")
    return recommendations


def reorder_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict which known customers order in each hub's latest round and write the evaluation metrics."""
    output = resolve_output_folder(spark, data_dir, output)
    responses = load_responses(spark, data_dir)
    predictions = predict_reorders(
        responses, round_calendar(responses, Tables(spark, data_dir).rounds)
    )
    write_evaluation(evaluate_reorders(predictions), output, "reorder_prediction")
    return predictions


def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster regular customers into six segments by product preference and write each segment's mean profile."""
    folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, data_dir, output)}/segment_profiles"
    )
    customers, mean_profiles = segment_customers(
        OrderBook.load(spark, data_dir).purchases
    )
    mean_profiles.write.parquet(folder.next_path())
    return customers


def intended_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred and billed quantities for free-text answers such as ``uma``, ``1 e meio`` or ``300g``."""
    return quantities.infer_intended_quantities(
        OrderBook.load(spark, data_dir).offered_lines
    )
