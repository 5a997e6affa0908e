"""Aggregates for the dashboard's cards and charts, and a cube for its filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero, total
from tillbook.operators.totals import (
    mean_commission_pct,
    seller_totals,
    percent_of_total,
    totals_by,
)

CUBE_DIMENSIONS = ("month", "tier", "category", "region")


def kpi_overview(ledger: DataFrame) -> DataFrame:
    """Return a single row of KPIs for the whole ledger."""
    # Compute the distinct count separately from the totals so its shuffle carries only seller ids.
    active_sellers = ledger.agg(F.count_distinct("seller_id")).scalar()
    return totals_by(ledger).select(
        "transactions",
        active_sellers.alias("active_sellers"),
        "first_date",
        "last_date",
        coalesce_zero("total_gmv").alias("total_gmv"),
        coalesce_zero("total_net_payout").alias("total_net_payout"),
        "discrepancy_count",
        "discrepancy_value",
    )


def _breakdown(ledger: DataFrame, key: str, *measures: str) -> DataFrame:
    return (
        totals_by(ledger, key)
        .select(
            key,
            "transactions",
            *measures,
            percent_of_total("transactions").alias("share_pct"),
        )
        .orderBy(F.desc("transactions"), key)
    )


def status_breakdown(ledger: DataFrame) -> DataFrame:
    """Return the count and share of sales by status. Status values are not normalized."""
    return _breakdown(ledger, "status")


def payment_method_breakdown(ledger: DataFrame) -> DataFrame:
    """Return the count, net payout and share of sales by payment method."""
    return _breakdown(ledger, "payment_method", "total_net_payout")


def tier_summary(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return sales and commission metrics by seller tier."""
    tier_totals = totals_by(
        seller_totals(ledger, sellers), "tier", active_sellers=F.count("*")
    )
    return tier_totals.select(
        "tier",
        "active_sellers",
        "transactions",
        "total_gmv",
        "total_commission",
        mean_commission_pct().alias("avg_commission_pct"),
    )


def tier_distribution(sellers: DataFrame) -> DataFrame:
    """Return the count and share of registered sellers by tier, including those with no sales."""
    return (
        sellers.groupBy("tier")
        .agg(F.count("*").alias("sellers"))
        .withColumn("share_pct", percent_of_total("sellers"))
        .orderBy(F.desc("sellers"), "tier")
    )


def payout_cube(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate payout metrics for every combination of month, tier, category and region.

    ``rolled_up`` is the grouping id: a bitmask of the dimensions a row aggregates over, with
    month = 8, tier = 4, category = 2 and region = 1.

    Each seller has one tier, category and region, so seller counts are additive across those
    dimensions. They are also additive across months if each seller is counted only in its first
    month. This gives exact distinct counts from a cube over a few thousand pre-aggregated rows,
    instead of expanding the ledger sixteen times.
    """
    first_month = F.min("month").over(Window.partitionBy("seller_id"))
    base_totals = totals_by(
        seller_totals(ledger, sellers, "month").withColumn("first_month", first_month),
        *CUBE_DIMENSIONS,
        sellers=F.count("*"),
        new_sellers=F.expr("count_if(month = first_month)"),
    )
    is_month_rolled_up = F.grouping("month") == 1
    active_sellers = F.when(is_month_rolled_up, F.sum("new_sellers")).otherwise(
        F.sum("sellers")
    )
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.sum("transactions").alias("transactions"),
        active_sellers.alias("active_sellers"),
        total("total_gmv").alias("total_gmv"),
        total("total_commission").alias("total_commission"),
        total("total_net_payout").alias("total_net_payout"),
        F.sum("discrepancy_count").alias("discrepancy_count"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")
