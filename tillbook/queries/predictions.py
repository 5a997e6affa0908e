"""Machine learning queries. Predictive models train before a cutoff date and score after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models import (
    anomalies,
    discrepancy,
    early_warning,
    forecast,
    refunds,
    segments,
)
from tillbook.models.rates import RateModel
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder

LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def _get_sales_since(data: DataFolder, cutoff: date) -> DataFrame:
    return data.ledger.filter(F.col("transaction_date") >= cutoff)


def discrepancy_likelihood(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Train, save and reload the discrepancy model, then score sales on or after ``cutoff``."""
    data = DataFolder(spark, data_dir)
    model_dir = scratch_folder(spark, "model")
    discrepancy.train(data.ledger, data.sellers, cutoff).save(model_dir)
    model = RateModel.load(spark, model_dir)
    return discrepancy.score(model, _get_sales_since(data, cutoff), data.sellers)


def refund_reserve_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict the refunded share of each sale on or after ``cutoff``."""
    data = DataFolder(spark, data_dir)
    model = refunds.train(data.ledger, data.sellers, cutoff)
    return refunds.score(model, _get_sales_since(data, cutoff), data.sellers)


def payout_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Forecast daily payouts per category over a four-week horizon."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_payouts(data.ledger, data.sellers, cutoff)


def seller_risk_early_warning(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Predict each active seller's probability of reaching the watchlist in the next quarter."""
    data = DataFolder(spark, data_dir)
    return early_warning.predict_watchlist_risk(data.ledger, data.sellers, cutoff)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five behavioural segments."""
    data = DataFolder(spark, data_dir)
    return segments.cluster_sellers(data.ledger, data.sellers)


def seller_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly anomaly scores for each seller, relative to that seller's baseline."""
    data = DataFolder(spark, data_dir)
    return anomalies.score_seller_anomalies(data.ledger, data.sellers, data.payments)
