"""Seller risk reports: tier counts, watchlist, peer ranking, rolling scores and tier migrations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.functions.dates import quarter_key
from tillbook.functions.money import coalesce_zero, percent
from tillbook.functions.risk import refund_rate, risk_points, risk_score, risk_tier
from tillbook.operators.periods import compare_consecutive_periods
from tillbook.operators.totals import seller_totals, totals_by
from tillbook.policy import DEFAULT_POLICY, RISK_TIERS, Policy
from tillbook.sources.scratch import materialize

INACTIVE = "Inactive"
UNRATED = "Unrated"


def with_risk(
    totals: DataFrame, policy: Policy = DEFAULT_POLICY, points: Column | None = None
) -> DataFrame:
    """Add ``refund_rate_pct``, ``risk_score`` and ``risk_tier`` columns to aggregated totals.

    Status points are computed from the counts in ``totals`` unless ``points`` is provided.
    """
    points = risk_points(policy) if points is None else points
    return (
        totals.withColumn("refund_rate_pct", refund_rate())
        .withColumn("risk_score", risk_score(points, "refund_rate_pct", policy))
        .withColumn("risk_tier", risk_tier("risk_score", policy))
    )


def risk_tier_breakdown(reconciled: DataFrame) -> DataFrame:
    """Count sellers per risk tier, sorted by descending count. Empty tiers have a count of 0."""
    tier_counts = [
        F.struct(
            F.lit(tier).alias("risk_tier"),
            F.count_if(F.col("risk_tier") == tier).alias("n"),
        )
        for tier in RISK_TIERS
    ]
    return (
        reconciled.agg(F.array(*tier_counts).alias("tiers"))
        .selectExpr("posexplode(tiers) AS (severity, tier)")
        .orderBy(F.desc("tier.n"), "severity")
        .selectExpr("tier.risk_tier", "tier.n AS sellers")
    )


def build_watchlist(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return sellers whose status points exceed the threshold, highest first, ignoring refunds."""
    return (
        seller_totals(ledger, sellers)
        .withColumn("risk_score", risk_points(policy))
        .filter(F.col("risk_score") > policy.watchlist_points)
        .selectExpr(
            "seller_id",
            "seller_name",
            "tier",
            "risk_score",
            "transactions AS total_txns",
        )
        .orderBy(F.desc("risk_score"), "seller_id")
    )


def compute_rolling_risk(
    ledger: DataFrame,
    sellers: DataFrame,
    days: int = 92,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each seller's risk score over a trailing ``days``-day window for each day with sales.

    Sales are pre-aggregated by day, so a seller's window partition has at most 366 rows per year.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    seller_window = Window.partitionBy("seller_id").orderBy("day_number")
    cumulative_window = seller_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = seller_window.rangeBetween(Window.unboundedPreceding, -days)

    # Spark recomputes a sliding frame for every row, whereas two cumulative sums are incremental.
    def rolling_sum(metric_col: str) -> Column:
        return F.sum(metric_col).over(cumulative_window) - coalesce_zero(
            F.sum(metric_col).over(expired_window)
        )

    count_columns = (
        "transactions",
        "discrepancy_count",
        "on_hold_count",
        "pending_count",
    )
    return (
        seller_totals(ledger, sellers.select("seller_id"), "transaction_date")
        .withColumn("day_number", F.unix_date("transaction_date"))
        .withColumn("total_refunds", coalesce_zero("total_refunds"))
        .withColumns(
            {
                name: rolling_sum(name)
                for name in (*count_columns, "total_gmv", "total_refunds")
            }
        )
        .transform(with_risk, policy)
        .select(
            "seller_id",
            "transaction_date",
            F.col("transactions").alias("total_txns"),
            "refund_rate_pct",
            "risk_score",
            "risk_tier",
        )
    )


def count_tier_migrations(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count sellers for each risk tier transition between consecutive quarters.

    A seller is Inactive in a quarter without sales, and Unrated if its score exceeds the policy's
    ceiling.
    """
    quarter_start = F.trunc("transaction_date", "quarter").alias("start")
    quarterly_risk = with_risk(
        seller_totals(ledger, sellers.select("seller_id"), quarter_start), policy
    )
    date_range = totals_by(ledger).select(F.struct("first_date", "last_date"))
    return (
        compare_consecutive_periods(
            quarterly_risk.fillna({"risk_tier": UNRATED}), "risk_tier", months=3
        )
        .groupBy(
            "start", F.col("was").alias("from_tier"), F.col("became").alias("to_tier")
        )
        .agg(F.count("*").alias("sellers"))
        .withColumn("span", date_range.scalar())
        .filter("start > span.first_date AND start <= span.last_date")
        .select(
            quarter_key("start").alias("to_quarter"), "from_tier", "to_tier", "sellers"
        )
        .fillna(INACTIVE, ["from_tier", "to_tier"])
    )


def peer_rank(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank sellers by risk points per 100 sales within their category and tier.

    Ranks are computed on a histogram of the rounded ratio, whose cardinality is bounded (30,001
    values under the default weights) regardless of the size of the peer group.
    """
    seller_risk = materialize(
        seller_totals(ledger, sellers)
        .withColumn("risk_points", risk_points(policy))
        .selectExpr(
            "seller_id", "category", "tier", "transactions AS total_txns", "risk_points"
        )
        .withColumn("points_per_100", percent("risk_points", "total_txns")),
        "rated-sellers",
    )
    histogram = seller_risk.groupBy("category", "tier", "points_per_100").agg(
        F.count("*").alias("tied"),
        F.sum("risk_points").alias("points"),
        F.sum("total_txns").alias("sales"),
    )
    peer_window = Window.partitionBy("category", "tier")
    higher_risk_window = peer_window.orderBy(F.desc("points_per_100")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    peer_ratio = percent(
        F.sum("points").over(peer_window), F.sum("sales").over(peer_window)
    )
    join_key = F.struct("category", "tier", "points_per_100").alias("standing")
    rank_lookup = histogram.select(
        join_key,
        F.sum("tied").over(peer_window).alias("peers"),
        peer_ratio.alias("peer_points_per_100"),
        (coalesce_zero(F.sum("tied").over(higher_risk_window)) + 1).alias("peer_rank"),
    )
    ranked = lookup_join(
        seller_risk.select("*", join_key),
        rank_lookup,
        "standing",
        spread_by="seller_id",
    )
    return ranked.drop("standing")
