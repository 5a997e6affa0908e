"""Queries for the reconciliation job, the standard SQL, and the monthly and category reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import categories, monthly
from tillbook.plans import query_bank
from tillbook.plans.reconciliation import run_reconciliation
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder


def reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation job and return each written section's row count and control total."""
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    report = run_reconciliation(spark, *input_paths, scratch_folder(spark, "report"))
    return report.control_totals()


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four report sections as CSV and return the row count read back from each."""
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    report = run_reconciliation(
        spark, *input_paths, scratch_folder(spark, "report"), fmt="csv"
    )
    return report.control_totals().drop("control_total")


def query_bank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard queries, write the results and return row counts and control totals."""
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    return query_bank.run_query_bank(
        spark, *input_paths, scratch_folder(spark, "query-bank")
    )


def sql_monthly_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly payout brief with Spark SQL over the registered views."""
    data = DataFolder(spark, data_dir)
    query = query_bank.load_statement("monthly_payout_brief")
    return query_bank.run_sql(data.ledger, data.sellers, query)


def monthly_payout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active sellers, volume, amounts, payout ratio and discrepancies by month."""
    return monthly.monthly_payout_summary(DataFolder(spark, data_dir).ledger)


def monthly_payout_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary without refund metrics."""
    return monthly.monthly_payout_tracking(DataFolder(spark, data_dir).ledger)


def monthly_payout_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five key metrics for each month."""
    return monthly.monthly_payout_brief(DataFolder(spark, data_dir).ledger)


def payout_growth_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month payout growth."""
    return monthly.payout_growth_mom(DataFolder(spark, data_dir).ledger)


def payout_growth_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's payout growth relative to every earlier month."""
    return monthly.payout_growth_all_pairs(DataFolder(spark, data_dir).ledger)


def payout_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's payout change by new, returning, continuing and lapsed sellers."""
    return monthly.payout_bridge(DataFolder(spark, data_dir).ledger)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, payout, commission, refunds and discrepancies by seller category."""
    data = DataFolder(spark, data_dir)
    return categories.category_performance(data.ledger, data.sellers)


def category_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, refund rate and discrepancy count per category."""
    return categories.category_digest(category_performance(spark, data_dir))


def category_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by discrepancies, with their refund rate and average commission."""
    data = DataFolder(spark, data_dir)
    return categories.category_refund_rates(data.ledger, data.sellers)
