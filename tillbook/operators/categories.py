"""Reports by seller category. Category is a seller attribute, so unregistered sellers are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.risk import refund_rate
from tillbook.operators.totals import (
    mean_commission_pct,
    seller_totals,
    percent_of_total,
    totals_by,
)


def _compute_category_metrics(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    category_totals = totals_by(
        seller_totals(ledger, sellers), "category", sellers=F.count("*")
    )
    return category_totals.select(
        "category",
        "sellers",
        "transactions",
        "total_gmv",
        F.col("total_net_payout").alias("total_payout"),
        mean_commission_pct().alias("avg_commission_pct"),
        refund_rate().alias("refund_rate_pct"),
        "discrepancy_count",
    )


def category_performance(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return volume, payout, commission, refunds and discrepancies by category, highest GMV first."""
    return _compute_category_metrics(ledger, sellers).orderBy(
        F.desc("total_gmv"), F.asc_nulls_last("category")
    )


def category_digest(performance: DataFrame) -> DataFrame:
    """Select the four ``category_performance`` columns shown in the run summary."""
    digest = performance.select(
        "category", "total_gmv", "refund_rate_pct", "discrepancy_count"
    )
    return digest.orderBy(F.desc("total_gmv"), F.asc_nulls_last("category"))


def category_refund_rates(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return refund and commission rates by category, highest discrepancy count first."""
    return (
        _compute_category_metrics(ledger, sellers)
        .selectExpr(
            "category",
            "sellers AS seller_count",
            "total_gmv",
            "refund_rate_pct",
            "discrepancy_count",
            "avg_commission_pct",
        )
        .orderBy(F.desc("discrepancy_count"), F.asc_nulls_last("category"))
    )


def category_gmv(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each category's GMV and its share of the total, highest first."""
    return (
        _compute_category_metrics(ledger, sellers)
        .select(
            "category", "total_gmv", percent_of_total("total_gmv").alias("share_pct")
        )
        .orderBy(F.desc("total_gmv"), F.asc_nulls_last("category"))
    )
