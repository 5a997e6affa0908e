"""Seller reporting and seller master data maintenance queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import monthly, sellers
from tillbook.plans import register_upkeep
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import DataFolder


def _reconcile_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return sellers.reconcile(data.ledger, data.sellers)


def seller_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's totals, risk score and risk tier, largest seller first."""
    data = DataFolder(spark, data_dir)
    return sellers.seller_reconciliation(data.ledger, data.sellers)


def top_sellers_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by GMV, with their discrepancy count and refund rate."""
    return sellers.top_sellers_by_gmv(_reconcile_sellers(spark, data_dir))


def sellers_by_tier(
    spark: SparkSession, data_dir: str, tier: str = "Gold"
) -> DataFrame:
    """Return the reconciled seller profiles for the given tier."""
    return sellers.sellers_by_tier(_reconcile_sellers(spark, data_dir), tier)


def seller_search(
    spark: SparkSession,
    data_dir: str,
    search_terms: tuple[str, ...] = ("slr0000", "& co.", "100%"),
) -> DataFrame:
    """For each search term, return the reconciled seller profiles whose name or ID contains it."""
    return sellers.search_sellers(_reconcile_sellers(spark, data_dir), search_terms)


def seller_page(
    spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 5
) -> DataFrame:
    """Return one page of reconciled seller profiles, ordered by GMV."""
    return sellers.seller_page(
        _reconcile_sellers(spark, data_dir), page=page, page_size=page_size
    )


def top_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers per category and month."""
    data = DataFolder(spark, data_dir)
    return sellers.top_sellers_per_category(data.ledger, data.sellers)


def gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by GMV and compute their cumulative share of the total."""
    data = DataFolder(spark, data_dir)
    return sellers.gmv_concentration(data.ledger, data.sellers)


def seller_payout_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's month-over-month payout growth."""
    return monthly.seller_payout_growth(DataFolder(spark, data_dir).ledger)


def onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller activity, value and discrepancy rate by onboarding quarter."""
    data = DataFolder(spark, data_dir)
    return sellers.onboarding_cohorts(data.ledger, data.sellers)


def dormant_sellers(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Return sellers with no sales in the last 92 days, along with their on-hold payouts."""
    data = DataFolder(spark, data_dir)
    return sellers.dormant_sellers(data.ledger, data.sellers, as_of)


def seller_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge seller updates into a copy of the seller master table and return the result."""
    data = DataFolder(spark, data_dir)
    seller_master_dir = scratch_folder(spark, "register")
    register_upkeep.store_register(spark, data.location("sellers"), seller_master_dir)
    return register_upkeep.apply_updates(
        spark, data.location("seller_updates"), seller_master_dir
    )


def seller_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the effective-dated history of each seller's tier."""
    input_paths = DataFolder(spark, data_dir).locations("sellers", "seller_updates")
    return register_upkeep.publish_tier_history(
        spark, *input_paths, scratch_folder(spark, "history")
    )
