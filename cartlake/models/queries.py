"""Queries that train and apply the models on a data directory (see `cartlake.dataset`)."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.dataset import load, load_silver, load_silver_by_order
from cartlake.models import (
    anomalies,
    churn,
    demand,
    next_order,
    recommendations,
    segments,
)
from cartlake.operators.cleaning import clean_silver
from cartlake.operators.messages import decode_events
from cartlake.schema import SEND_ORDER


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by order count, cart size and reorder rate."""
    return segments.customer_segments(load_silver(spark, data_dir))


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously purchased product appears in the customer's last order."""
    return next_order.predict_reorders(load_silver_by_order(spark, data_dir))


def next_order_gap_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual gap in days before each customer's last order."""
    return next_order.predict_order_gaps(load_silver(spark, data_dir))


def customer_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the last four weeks."""
    return churn.predict_churn(load_silver(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not purchased yet."""
    return recommendations.recommend_products(load_silver_by_order(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's forecast and actual demand for the last fourteen days."""
    return demand.forecast_demand(
        load_silver(spark, data_dir), load(spark, data_dir, "products")
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the topic's new orders against each customer's history in bronze."""
    incoming = clean_silver(
        decode_events(load(spark, data_dir, "order_messages"), SEND_ORDER), SEND_ORDER
    )
    return anomalies.score_new_orders(load_silver(spark, data_dir), incoming)
