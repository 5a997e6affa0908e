"""Reports by booking month. All sales are included, whether or not the seller is registered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_key
from tillbook.functions.money import (
    TOTAL_TYPE,
    growth_percent,
    coalesce_zero,
    percent,
    total,
)
from tillbook.functions.risk import refund_rate
from tillbook.operators.periods import compare_consecutive_periods
from tillbook.operators.totals import totals_by

_CHANGE_REASONS = ("new", "returning", "growing", "shrinking", "lapsed")


def monthly_payout_summary(ledger: DataFrame) -> DataFrame:
    """Return active sellers, volume, monetary totals, payout ratio and discrepancies per month."""
    monthly_totals = totals_by(
        ledger, "month", active_sellers=F.count_distinct("seller_id")
    )
    return monthly_totals.select(
        "month",
        "active_sellers",
        F.col("transactions").alias("total_transactions"),
        "total_gmv",
        "total_commission",
        "total_refunds",
        "total_net_payout",
        percent("total_net_payout", "total_gmv").alias("payout_ratio_pct"),
        "discrepancy_count",
        "discrepancy_value",
    ).orderBy("month")


def monthly_payout_tracking(ledger: DataFrame) -> DataFrame:
    """Return the monthly summary without the refunds column."""
    return monthly_payout_summary(ledger).drop("total_refunds")


def monthly_payout_brief(ledger: DataFrame) -> DataFrame:
    """Return the five headline columns of the monthly summary."""
    return monthly_payout_summary(ledger).select(
        "month", "active_sellers", "total_gmv", "total_net_payout", "discrepancy_count"
    )


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Return monthly GMV, payout and refunds for trend charts. Missing months are not filled."""
    monthly_totals = totals_by(ledger, "month").withColumn(
        "refund_rate_pct", refund_rate()
    )
    return monthly_totals.select(
        "month", "total_gmv", "total_net_payout", "total_refunds", "refund_rate_pct"
    ).orderBy("month")


def monthly_refund_rate(ledger: DataFrame) -> DataFrame:
    """Return refunds as a percentage of GMV for each month."""
    return monthly_trend(ledger).drop("total_net_payout")


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two monthly summaries by month, treating a month missing from either side as 0."""
    return (
        before.alias("old")
        .join(after.alias("new"), "month", "full")
        .selectExpr(
            "month",
            "coalesce(old.total_transactions, 0) AS transactions_before",
            "coalesce(new.total_transactions, 0) AS transactions_after",
            "coalesce(new.active_sellers, 0) AS sellers_after",
            "coalesce(old.total_net_payout, 0) AS payout_before",
            "coalesce(new.total_net_payout, 0) AS payout_after",
        )
        .withColumn(
            "payout_change", F.expr("payout_after - payout_before").cast(TOTAL_TYPE)
        )
        .orderBy("month")
    )


def _sum_payouts_by(ledger: DataFrame, *keys: str) -> DataFrame:
    return totals_by(ledger, *keys).selectExpr(
        *keys, "total_net_payout AS total_payout"
    )


def payout_growth_mom(ledger: DataFrame) -> DataFrame:
    """Compute each month's payout growth relative to the previous month with sales."""
    return (
        _sum_payouts_by(ledger, "month")
        .withColumn("prev_payout", F.lag("total_payout").over(Window.orderBy("month")))
        .withColumn("mom_growth_pct", growth_percent("total_payout", "prev_payout"))
        .orderBy("month")
    )


def payout_growth_all_pairs(ledger: DataFrame) -> DataFrame:
    """Compare each month's payout with every earlier month's; the first month has a null baseline.

    The ledger is aggregated to twelve rows per year in one scan, and only those rows are paired.
    """
    preceding_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        _sum_payouts_by(ledger, "month")
        .withColumn("earlier", F.collect_list("total_payout").over(preceding_window))
        .selectExpr(
            "month", "total_payout", "posexplode_outer(earlier) AS (nth, prev_payout)"
        )
        .withColumn("mom_growth_pct", growth_percent("total_payout", "prev_payout"))
        .orderBy("month", "nth")
        .drop("nth")
    )


def seller_payout_growth(ledger: DataFrame) -> DataFrame:
    """Compute each seller's monthly payout growth relative to its previous month with sales."""
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    return (
        _sum_payouts_by(ledger.filter("seller_id IS NOT NULL"), "seller_id", "month")
        .withColumns(
            {
                "prev_month": F.lag("month").over(seller_window),
                "prev_payout": F.lag("total_payout").over(seller_window),
            }
        )
        .withColumn("growth_pct", growth_percent("total_payout", "prev_payout"))
    )


def payout_bridge(ledger: DataFrame) -> DataFrame:
    """Break down the payout change between consecutive calendar months by seller activity.

    ``opening_payout`` plus the changes from new, returning, growing, shrinking and lapsed sellers
    equals ``closing_payout``. Sales are grouped by transaction date rather than booking month, and
    those with a null seller id are treated as one seller.
    """
    seller_months = totals_by(
        ledger, "seller_id", F.trunc("transaction_date", "MM").alias("start")
    )
    reason = (
        F.when(F.col("is_first"), "new")
        .when(F.isnull("was"), "returning")
        .when(F.isnull("became"), "lapsed")
        .when(F.expr("became >= was"), "growing")
        .otherwise("shrinking")
    )
    change = coalesce_zero("became") - coalesce_zero("was")
    metrics = {
        "opening_payout": total("was"),
        **{
            f"{name}_payout": total(change, where=reason == name)
            for name in _CHANGE_REASONS
        },
        "closing_payout": total("became"),
    }
    return (
        compare_consecutive_periods(seller_months, "total_net_payout", months=1)
        .groupBy("start")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        # Drop the month after the ledger ends, in which every seller would appear to have lapsed.
        .withColumn("beyond_end", F.max("start").over(Window.partitionBy()))
        .filter("start < beyond_end")
        .select(month_key("start").alias("month"), *metrics)
        .orderBy("month")
    )
