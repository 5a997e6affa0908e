"""Audit and data quality checks on the feed and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audit, outliers
from tillbook.sources.tables import DataFolder


def raw_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues in the raw sales feed by day."""
    data = DataFolder(spark, data_dir)
    return audit.summarize_feed_quality(data.feed, data.sellers)


def ledger_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlement rule violations in the ledger."""
    data = DataFolder(spark, data_dir)
    return audit.find_rule_violations(data.ledger, data.sellers)


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between monthly totals and the seller and discrepancy reports."""
    data = DataFolder(spark, data_dir)
    return audit.report_tie_out(data.ledger, data.sellers)


def double_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales booked under different transaction ids."""
    return audit.double_booked_sales(DataFolder(spark, data_dir).ledger)


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample of payouts with a sampling interval of 100,000."""
    return audit.monetary_unit_sample(DataFolder(spark, data_dir).ledger)


def gmv_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose GMV is an outlier within their category."""
    data = DataFolder(spark, data_dir)
    return outliers.find_gmv_outliers(data.ledger, data.sellers)
