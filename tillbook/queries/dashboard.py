"""Dashboard queries and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import categories, dashboard, monthly, sketches
from tillbook.operators.controls import row_counts
from tillbook.operators.sellers import seller_reconciliation
from tillbook.plans import exports
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all nine dashboard views as CSV and return the row count read back from each."""
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    exported = exports.export_dashboard(
        spark, *input_paths, scratch_folder(spark, "downloads")
    )
    return row_counts("view_name", exported)


def view_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seller reconciliation view as CSV and return the data read back."""
    data = DataFolder(spark, data_dir)
    views = {"seller_reconciliation": seller_reconciliation(data.ledger, data.sellers)}
    (exported,) = exports.export_views(
        spark, views, scratch_folder(spark, "downloads")
    ).values()
    return exported


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-level KPIs over the entire ledger."""
    return dashboard.kpi_overview(DataFolder(spark, data_dir).ledger)


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of sales by status."""
    return dashboard.status_breakdown(DataFolder(spark, data_dir).ledger)


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, payout and share of sales by payment method."""
    return dashboard.payment_method_breakdown(DataFolder(spark, data_dir).ledger)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, payout and refund rate by month."""
    return monthly.monthly_trend(DataFolder(spark, data_dir).ledger)


def monthly_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds as a share of GMV by month."""
    return monthly.monthly_refund_rate(DataFolder(spark, data_dir).ledger)


def category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's GMV and its share of the total."""
    data = DataFolder(spark, data_dir)
    return categories.category_gmv(data.ledger, data.sellers)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission rate, commission and GMV by seller tier."""
    data = DataFolder(spark, data_dir)
    return dashboard.tier_summary(data.ledger, data.sellers)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of registered sellers by tier."""
    return dashboard.tier_distribution(DataFolder(spark, data_dir).sellers)


def payout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of payout metrics over month, tier, category and region."""
    data = DataFolder(spark, data_dir)
    return dashboard.payout_cube(data.ledger, data.sellers)


def approx_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active sellers per category over the trailing week and month."""
    data = DataFolder(spark, data_dir)
    return sketches.active_sellers(data.ledger, data.sellers)


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payout amount quantiles by month and tier."""
    data = DataFolder(spark, data_dir)
    return sketches.estimate_payout_quantiles(data.ledger, data.sellers)


def approx_discrepancy_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sellers with roughly 1% or more of a month's discrepancies."""
    return sketches.find_discrepancy_heavy_hitters(DataFolder(spark, data_dir).ledger)
