"""Queries on the overpayments and underpayments recorded in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import discrepancies
from tillbook.policy import UNDERPAYMENT
from tillbook.sources.tables import DataFolder


def detect_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-zero discrepancies with seller attributes, largest first."""
    data = DataFolder(spark, data_dir)
    return discrepancies.detect_discrepancies(data.ledger, data.sellers)


def discrepancies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the underpayment discrepancies."""
    data = DataFolder(spark, data_dir)
    return discrepancies.discrepancies_by_type(data.ledger, data.sellers, UNDERPAYMENT)


def discrepancy_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales in discrepancy status, regardless of amount, largest impact first."""
    data = DataFolder(spark, data_dir)
    return discrepancies.discrepancy_review_queue(data.ledger, data.sellers)


def discrepancy_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-column summary of the review queue."""
    data = DataFolder(spark, data_dir)
    return discrepancies.select_review_summary(data.ledger, data.sellers)


def amount_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total absolute amount of the reported discrepancies."""
    data = DataFolder(spark, data_dir)
    return discrepancies.amount_at_risk(
        discrepancies.discrepancies(data.ledger, data.sellers)
    )


def discrepancy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review workload and amount covered at each threshold from 0 to 500."""
    data = DataFolder(spark, data_dir)
    return discrepancies.sweep_thresholds(data.ledger, data.sellers)


def discrepancy_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category, tier, region and payment method combinations with high discrepancy rates."""
    data = DataFolder(spark, data_dir)
    return discrepancies.find_hotspots(data.ledger, data.sellers)
