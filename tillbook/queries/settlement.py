"""Settlement queries over the raw feed, covering individual rules and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import pricing, settlement
from tillbook.plans.ledger_build import build_ledger
from tillbook.plans.ledger_merge import LedgerMergeResult, merge_feed, store_ledger
from tillbook.plans.period_close import close_period
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder


def settle_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the raw feed and return the resulting ledger rows."""
    data = DataFolder(spark, data_dir)
    return settlement.settle_ledger(data.feed, data.sellers)


def commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission rate for each new sale, based on the seller's tier."""
    return settle_ledger(spark, data_dir).select("transaction_id", "commission_rate")


def commission_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission amount for each new sale."""
    return settle_ledger(spark, data_dir).select("transaction_id", "commission_amount")


def net_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net payout for each new sale."""
    return settle_ledger(spark, data_dir).select("transaction_id", "net_payout")


def payout_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payout status for each new sale."""
    return settle_ledger(spark, data_dir).select("transaction_id", "status")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger month for each new sale."""
    return settle_ledger(spark, data_dir).select("transaction_id", "month")


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose latest revision cannot be settled, with the rejection reason."""
    return settlement.rejected(
        settlement.get_latest_revisions(DataFolder(spark, data_dir).feed)
    )


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the settled feed without writing the ledger."""
    data = DataFolder(spark, data_dir)
    sales_df = settlement.get_latest_revisions(data.feed)
    settled_df = settlement.settle(sales_df, data.sellers, keys_from=data.feed)
    return settlement.control_totals(settled_df, data.sellers)


def ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the feed, write the tables and CSV exports, and return their control totals."""
    input_paths = DataFolder(spark, data_dir).locations("raw_transactions", "sellers")
    return build_ledger(spark, *input_paths, scratch_folder(spark, "books"))


def settle_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the period close and return the main metrics from the exported category section."""
    input_paths = DataFolder(spark, data_dir).locations("raw_transactions", "sellers")
    report = close_period(spark, *input_paths, scratch_folder(spark, "period"))
    return report.section("category_performance").drop(
        "avg_commission_pct", "refund_rate_pct"
    )


def _merge_into_copy(
    spark: SparkSession, data_dir: str, *, keep_summary: bool
) -> LedgerMergeResult:
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "books")
    store_ledger(
        spark, data.location("payout_ledger"), output_dir, keep_summary=keep_summary
    )
    input_paths = data.locations("raw_transactions", "sellers")
    return merge_feed(spark, *input_paths, output_dir, keep_summary=keep_summary)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the ledger and return every row with its merge action."""
    merged_df = _merge_into_copy(spark, data_dir, keep_summary=False).ledger()
    return merged_df.select(
        "transaction_id",
        "seller_id",
        "month",
        "gmv",
        "commission_amount",
        "net_payout",
        "status",
        "merge_action",
    )


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored monthly summary from the feed and return the change for each month."""
    return _merge_into_copy(spark, data_dir, keep_summary=True).restatement()


def commission_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new sale's commission and adjustment using the tier as of the sale date."""
    data = DataFolder(spark, data_dir)
    return pricing.commission_at_sale_time(data.feed, data.sellers, data.seller_updates)


def rate_card_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of each proposed rate card on commission and payout holds, by tier."""
    data = DataFolder(spark, data_dir)
    return pricing.reprice(data.ledger, data.sellers, data.read("rate_cards"))
