"""Seller-level reports: reconciliation, rankings, search and activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.functions.dates import quarter_key
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, percent, total
from tillbook.operators.risk import with_risk
from tillbook.operators.totals import mean_commission_pct, seller_totals, totals_by
from tillbook.policy import DEFAULT_POLICY, ON_HOLD, Policy
from tillbook.sources.scratch import materialize

# Columns of a reconciled seller that are displayed on the dashboard.
PROFILE_COLUMNS = (
    "seller_id",
    "seller_name",
    "tier",
    "category",
    "region",
    "total_txns",
    "total_gmv",
    "total_payout",
    "risk_score",
)


def reconcile(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return totals, risk score and risk tier for each registered seller with sales, unsorted."""
    return (
        with_risk(seller_totals(ledger, sellers), policy)
        .withColumn("avg_commission_pct", mean_commission_pct())
        .selectExpr(
            "seller_id",
            "seller_name",
            "tier",
            "category",
            "region",
            "transactions AS total_txns",
            "total_gmv",
            "total_net_payout AS total_payout",
            "avg_commission_pct",
            "refund_rate_pct",
            "discrepancy_count AS discrepancies",
            "discrepancy_value",
            "on_hold_count AS on_hold_txns",
            "pending_count AS pending_txns",
            "risk_score",
            "risk_tier",
        )
    )


def _sort_by_gmv(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("total_gmv"), "seller_id")


def seller_reconciliation(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the seller reconciliation report, sorted by GMV descending."""
    return _sort_by_gmv(reconcile(ledger, sellers, policy))


def top_sellers_by_gmv(reconciled: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top sellers by GMV, with their discrepancy count and refund rate."""
    return (
        _sort_by_gmv(reconciled)
        .limit(top_n)
        .selectExpr(
            "seller_id",
            "seller_name",
            "tier",
            "category",
            "total_txns AS txns",
            "total_gmv",
            "total_payout AS net_payout",
            "discrepancies AS disc_count",
            "refund_rate_pct",
        )
    )


def sellers_by_tier(reconciled: DataFrame, tier: str) -> DataFrame:
    """Return the seller profiles in the given tier, sorted by GMV descending."""
    return _sort_by_gmv(
        reconciled.filter(F.col("tier") == tier).select(*PROFILE_COLUMNS)
    )


def search_sellers(reconciled: DataFrame, terms: str | Sequence[str]) -> DataFrame:
    """For each term, return profiles whose name or ID contains it (literal, case-insensitive)."""
    terms = [terms] if isinstance(terms, str) else list(dict.fromkeys(terms))
    name = F.lower("seller_name")
    seller_id = F.lower("seller_id")
    matched_terms = F.filter(
        F.lit(terms).cast("array<string>"),
        lambda term: name.contains(F.lower(term)) | seller_id.contains(F.lower(term)),
    )
    return reconciled.select(
        F.explode(matched_terms).alias("search_text"), *PROFILE_COLUMNS
    )


def seller_page(
    reconciled: DataFrame,
    sort_by: str = "total_gmv",
    descending: bool = True,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """Return one page of profiles (1-based). Nulls sort last and ties are broken by seller ID."""
    if sort_by not in reconciled.columns:
        raise ValueError(
            f"cannot sort by {sort_by!r}; choose from {reconciled.columns}"
        )
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    order = [
        F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by),
        "seller_id",
    ]
    offset = (page - 1) * page_size
    page_rows = reconciled.orderBy(*order).offset(offset).limit(page_size)
    row_no = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return page_rows.select(row_no.alias("row_no"), *PROFILE_COLUMNS).orderBy("row_no")


def top_sellers_per_category(
    ledger: DataFrame, sellers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top sellers by GMV per category and month, with their share of category GMV.

    The rank filter directly follows the window, so each task keeps only its local top N before the
    shuffle. Category totals use a separate aggregation because a window sum would need every row.
    """
    monthly_totals = materialize(
        seller_totals(ledger, sellers, "month").selectExpr(
            "month",
            "category",
            "seller_id",
            "total_gmv",
            "discrepancy_count AS disc_count",
        ),
        "seller-months",
    )
    market_key = F.struct("month", "category")
    market_totals = monthly_totals.groupBy(market_key.alias("market")).agg(
        total("total_gmv").alias("size")
    )
    rank_window = Window.partitionBy("month", "category").orderBy(
        F.desc("total_gmv"), "seller_id"
    )
    return (
        monthly_totals.withColumn("gmv_rank", F.row_number().over(rank_window))
        .filter(F.col("gmv_rank") <= top_n)
        .join(market_totals, market_key == F.col("market"))
        .join(sellers.select("seller_id", "seller_name"), "seller_id")
        .select(
            "month",
            "category",
            "gmv_rank",
            "seller_id",
            "seller_name",
            "total_gmv",
            "disc_count",
            percent("total_gmv", "size").alias("share_pct"),
        )
    )


def gmv_concentration(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rank sellers by GMV and compute their cumulative share of total GMV."""
    seller_gmv = materialize(
        seller_totals(ledger, sellers).select("seller_id", "total_gmv"), "sizes"
    )
    ranked = with_running_aggregates(
        seller_gmv.withColumn("largest_first", -F.col("total_gmv")),
        group_by=[],
        order_by=["largest_first", "seller_id"],
        sums={"gmv_rank": F.lit(1), "cumulative_gmv": F.col("total_gmv")},
    )
    return ranked.withColumn(
        "all_gmv", seller_gmv.agg(total("total_gmv")).scalar()
    ).select(
        "seller_id",
        "gmv_rank",
        "total_gmv",
        F.col("cumulative_gmv").cast(TOTAL_TYPE),
        percent("cumulative_gmv", "all_gmv").alias("cumulative_pct"),
    )


def onboarding_cohorts(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return monthly sales activity for each quarterly onboarding cohort."""
    cohorts = sellers.select(
        "seller_id", quarter_key("onboarding_date").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy(F.col("cohort").alias("sized")).agg(
        F.count("*").alias("cohort_sellers")
    )
    activity = totals_by(
        seller_totals(ledger, cohorts, "month"),
        "cohort",
        "month",
        active_sellers=F.count("*"),
    )
    return activity.join(cohort_sizes, F.expr("cohort <=> sized")).select(
        "cohort",
        "month",
        "cohort_sellers",
        "active_sellers",
        percent("active_sellers", "cohort_sellers").alias("active_pct"),
        "transactions",
        "total_gmv",
        percent("discrepancy_count", "transactions").alias("discrepancy_pct"),
    )


def dormant_sellers(
    ledger: DataFrame, sellers: DataFrame, as_of: date, min_idle_days: int = 92
) -> DataFrame:
    """Return registered sellers that never sold or are inactive, with their on-hold payouts."""
    activity = totals_by(
        ledger.filter(F.col("transaction_date") <= as_of),
        "seller_id",
        held=total("net_payout", where=F.col("status") == ON_HOLD),
    )
    return (
        sellers.join(activity, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            "tier",
            F.col("last_date").alias("last_sale_date"),
            F.datediff(F.lit(as_of), "last_date").alias("idle_days"),
            coalesce_zero("transactions").alias("total_txns"),
            coalesce_zero("held").alias("held_amount"),
        )
        .filter(F.isnull("idle_days") | (F.col("idle_days") >= min_idle_days))
    )
