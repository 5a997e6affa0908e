"""Seller risk and alert queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import alerts, risk
from tillbook.operators.sellers import reconcile
from tillbook.sources.tables import DataFolder


def seller_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's risk score and risk tier."""
    data = DataFolder(spark, data_dir)
    return reconcile(data.ledger, data.sellers).select(
        "seller_id", "risk_score", "risk_tier"
    )


def seller_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's risk score: status points plus any high refund rate penalty."""
    return seller_risk_tier(spark, data_dir).drop("risk_tier")


def risk_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers in each risk tier."""
    return risk.risk_tier_breakdown(seller_risk_tier(spark, data_dir))


def seller_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers with more than 10 status points."""
    data = DataFolder(spark, data_dir)
    return risk.build_watchlist(data.ledger, data.sellers)


def rolling_seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily risk score over a rolling one-quarter window."""
    data = DataFolder(spark, data_dir)
    return risk.compute_rolling_risk(data.ledger, data.sellers)


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter seller transitions between risk tiers."""
    data = DataFolder(spark, data_dir)
    return risk.count_tier_migrations(data.ledger, data.sellers)


def seller_risk_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers within their peer group by risk points per 100 sales."""
    data = DataFolder(spark, data_dir)
    return risk.peer_rank(data.ledger, data.sellers)


def _run_alerts(
    spark: SparkSession, data_dir: str, *templates: alerts.AlertTemplate
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return alerts.generate_alerts(data.ledger, data.sellers, alerts=templates)


def generate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all default alerts triggered by the ledger."""
    return _run_alerts(spark, data_dir, *alerts.DEFAULT_ALERTS)


def alert_large_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert if any absolute discrepancy exceeds 400."""
    return _run_alerts(spark, data_dir, alerts.LARGE_DISCREPANCY)


def alert_critical_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert if any seller is in the Critical risk tier."""
    return _run_alerts(spark, data_dir, alerts.CRITICAL_SELLERS)


def alert_high_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert if any seller's refund rate exceeds 8%."""
    return _run_alerts(spark, data_dir, alerts.HIGH_REFUND_RATE)
