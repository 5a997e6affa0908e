"""Queries that backfill each streaming job in micro-batches and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.actions import run_concurrently
from tillbook.distributed.joins import estimate_size_bytes
from tillbook.sources import schemas
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder
from tillbook.streaming import (
    alerts,
    confirmations,
    daily_totals,
    flag_rates,
    seller_risk,
    settlement,
)
from tillbook.streaming.sources import replay


def _replay_table(data: DataFolder, table: str, *columns: str) -> DataFrame:
    schema = schemas.SCHEMAS_BY_TABLE[table]
    return replay(
        data.spark,
        data.location(table),
        schemas.select_fields(schema, *columns or schema.names),
    )


def _num_state_partitions(data: DataFolder) -> int:
    """Use one state partition per 128 MB of feed (minimum 4), as Spark never repartitions state."""
    return max(4, estimate_size_bytes(data.feed) // 2**27)


def stream_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the feed as a stream and return the resulting ledger."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "live-ledger")
    feed_stream = _replay_table(data, "raw_transactions")
    settlement.start_settlement(
        feed_stream, data.sellers, output_dir
    ).awaitTermination()
    return settlement.read_live_ledger(spark, output_dir).select(
        "transaction_id",
        "revision",
        "seller_id",
        "month",
        "gmv",
        "commission_amount",
        "net_payout",
        "status",
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per payment method, updated as corrections arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "daily-totals")
    feed_stream = _replay_table(data, "raw_transactions")
    daily_totals.start_daily_totals(
        feed_stream, data.sellers, output_dir
    ).awaitTermination()
    return daily_totals.read_daily_totals(spark, output_dir)


def stream_discrepancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log for revisions with a discrepancy above 400."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "alert-log")
    feed_stream = _replay_table(data, "raw_transactions")
    sizing_kwargs = {
        "state_partitions": _num_state_partitions(data),
        "past_sales": data.feed,
    }
    alerts.start_discrepancy_alerts(
        feed_stream, data.sellers, output_dir, **sizing_kwargs
    ).awaitTermination()
    return alerts.read_alerts(spark, output_dir)


def stream_flag_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag rate of new sales per payment method over 24-hour sliding windows."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "flag-rates")
    feed_stream = _replay_table(data, "raw_transactions", *flag_rates.FEED_COLUMNS)
    num_partitions = _num_state_partitions(data)
    flag_rates.start_flag_rates(
        feed_stream, output_dir, state_partitions=num_partitions
    ).awaitTermination()
    return flag_rates.read_flag_rates(spark, output_dir)


def stream_seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's current risk score and the date they entered the watchlist."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "live-risk")
    ledger_stream = _replay_table(data, "payout_ledger", *seller_risk.LEDGER_COLUMNS)
    seller_risk.start_seller_risk(
        ledger_stream, data.sellers, output_dir
    ).awaitTermination()
    return seller_risk.read_seller_risk(spark, output_dir)


def stream_payment_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which released payouts the bank paid in full within 14 days."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "confirmations")
    ledger_stream, payments_stream = run_concurrently(
        spark,
        lambda: _replay_table(data, "payout_ledger", *confirmations.LEDGER_COLUMNS),
        lambda: _replay_table(data, "bank_payments", *confirmations.PAYMENT_COLUMNS),
    )
    confirmations.start_payment_confirmation(
        ledger_stream, payments_stream, output_dir
    ).awaitTermination()
    return confirmations.read_confirmations(spark, output_dir)
