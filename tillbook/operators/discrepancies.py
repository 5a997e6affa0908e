"""Overpayment and underpayment reports for registered sellers: listings, totals and hotspots.

All reports rely on the ledger status, so they exclude discrepancies on sales that are on hold;
``tillbook.operators.audit.report_tie_out`` accounts for those.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE, abs_exceeds, percent, total
from tillbook.functions.settlement import discrepancy_type
from tillbook.operators.totals import seller_totals, totals_by, with_seller_profile
from tillbook.policy import DISCREPANCY, OVERPAYMENT, UNDERPAYMENT

_SEGMENT_COLUMNS = ("category", "tier", "region", "payment_method")


def flagged_sales(ledger: DataFrame) -> DataFrame:
    """Return the sales in discrepancy status.

    Jobs materialize this small subset because sorting scans its input twice.
    """
    return ledger.filter(F.col("status") == DISCREPANCY)


def discrepancies(
    ledger: DataFrame, sellers: DataFrame, threshold: Decimal | float | None = 0
) -> DataFrame:
    """Return flagged sales whose absolute discrepancy exceeds ``threshold``, unsorted.

    A threshold of ``None`` also includes sales with a zero or null discrepancy amount.
    """
    flagged_df = flagged_sales(ledger)
    if threshold is not None:
        flagged_df = flagged_df.filter(abs_exceeds("discrepancy_amount", threshold))
    return with_seller_profile(
        flagged_df, sellers, "seller_name", "tier", "category", "region"
    ).select(
        "transaction_id",
        "seller_id",
        "seller_name",
        "tier",
        "category",
        "region",
        "month",
        "transaction_date",
        "gmv",
        "commission_amount",
        "refund_amount",
        "net_payout",
        "discrepancy_amount",
        discrepancy_type("discrepancy_amount").alias("discrepancy_type"),
        F.abs("discrepancy_amount").alias("abs_discrepancy"),
    )


def _sort_by_abs_discrepancy(discrepancies_df: DataFrame) -> DataFrame:
    return discrepancies_df.orderBy(
        F.desc_nulls_last("abs_discrepancy"), "transaction_id"
    )


def detect_discrepancies(
    ledger: DataFrame, sellers: DataFrame, threshold: Decimal | float = 0
) -> DataFrame:
    """Return discrepancies above ``threshold`` with seller attributes, largest first."""
    return _sort_by_abs_discrepancy(discrepancies(ledger, sellers, threshold))


def discrepancies_by_type(
    ledger: DataFrame, sellers: DataFrame, kind: str
) -> DataFrame:
    """Return either overpayments or underpayments, depending on ``kind``, largest first."""
    predicates = {
        OVERPAYMENT: "discrepancy_amount > 0",
        UNDERPAYMENT: "discrepancy_amount < 0",
    }
    if kind not in predicates:
        raise ValueError(f"kind must be one of {sorted(predicates)}, not {kind!r}")
    return detect_discrepancies(ledger.filter(predicates[kind]), sellers)


def discrepancy_review_queue(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return all sales in discrepancy status, by descending absolute amount with nulls last."""
    return _sort_by_abs_discrepancy(
        discrepancies(ledger, sellers, threshold=None)
    ).selectExpr(
        "transaction_id",
        "seller_id",
        "seller_name",
        "tier",
        "month",
        "gmv",
        "net_payout",
        "discrepancy_amount",
        "discrepancy_type",
        "abs_discrepancy AS abs_impact",
    )


def select_review_summary(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Select five summary columns from the review queue."""
    return discrepancy_review_queue(ledger, sellers).selectExpr(
        "transaction_id",
        "seller_name",
        "tier",
        "discrepancy_amount",
        "discrepancy_type AS type",
    )


def amount_at_risk(discrepancies_df: DataFrame) -> DataFrame:
    """Count discrepancies and sum their absolute amounts, so opposite signs do not cancel out."""
    return discrepancies_df.agg(
        F.count("*").alias("discrepancy_count"),
        total("abs_discrepancy").alias("amount_at_risk"),
    )


def sweep_thresholds(
    ledger: DataFrame, sellers: DataFrame, thresholds: Sequence[int] = range(0, 501, 50)
) -> DataFrame:
    """Return the review workload and the share of the amount at risk covered by each threshold.

    Sales are pre-aggregated by seller and highest threshold exceeded, so only those aggregates are
    exploded across the lower thresholds.
    """
    if not thresholds or min(thresholds) < 0:
        raise ValueError("give at least one threshold, and none below 0")
    threshold_array = F.lit(sorted({0, *thresholds}))
    discrepancy = F.col("discrepancy_amount")
    bucket_totals = (
        ledger.filter((F.col("status") == DISCREPANCY) & abs_exceeds(discrepancy, 0))
        .groupBy(
            "seller_id",
            F.size(F.filter(threshold_array, lambda t: t < F.abs(discrepancy))).alias(
                "cleared"
            ),
        )
        .agg(
            F.count("*").alias("sales"),
            total(discrepancy, where=discrepancy > 0).alias("overpaid"),
            total(-discrepancy, where=discrepancy < 0).alias("underpaid"),
        )
        .join(sellers, "seller_id", "left_semi")
        .withColumn(
            "threshold", F.explode(F.slice(threshold_array, 1, F.col("cleared")))
        )
    )
    thresholds_df = ledger.sparkSession.range(1).select(
        F.explode(threshold_array).alias("threshold")
    )
    total_at_risk = F.max("amount_at_risk").over(Window.partitionBy())
    return (
        bucket_totals.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.expr("coalesce(sum(sales), 0) AS discrepancy_count"),
            F.count_distinct("seller_id").alias("sellers"),
            total("overpaid").alias("overpaid"),
            total("underpaid").alias("underpaid"),
        )
        .withColumn("amount_at_risk", F.expr("overpaid + underpaid").cast(TOTAL_TYPE))
        .withColumn("covered_pct", percent("amount_at_risk", total_at_risk))
        .filter(F.col("threshold").isin(list(thresholds)))
        .orderBy("threshold")
    )


def find_hotspots(
    ledger: DataFrame,
    sellers: DataFrame,
    min_share: Decimal = Decimal("0.01"),
    min_lift: Decimal = Decimal("1.25"),
) -> DataFrame:
    """Find segments with at least ``min_share`` of all discrepancies and a lift of ``min_lift``.

    Lift is the segment's discrepancy rate divided by the overall rate. A segment groups by one to
    three of category, tier, region and payment method; null means any value. Both minimums are
    compared using integer arithmetic, so a segment exactly on a boundary is included.
    """
    base_totals = totals_by(
        seller_totals(ledger, sellers, "payment_method"), *_SEGMENT_COLUMNS
    )
    grouping_sets = [
        list(columns)
        for size in range(4)
        for columns in combinations(_SEGMENT_COLUMNS, size)
    ]
    segments = base_totals.groupingSets(grouping_sets, *_SEGMENT_COLUMNS).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("discrepancy_count").alias("discrepancies"),
        F.bit_count(F.grouping_id()).alias("open_columns"),
    )
    null_count = sum(F.isnull(name).cast("int") for name in _SEGMENT_COLUMNS)
    segments = segments.filter(null_count == F.col("open_columns")).selectExpr(
        "*",
        "cast(max(transactions) OVER () AS decimal(19,0)) AS all_sales",
        "cast(max(discrepancies) OVER () AS decimal(19,0)) AS all_found",
    )
    segment_discrepancies = F.col("discrepancies").cast("decimal(19,0)")
    total_discrepancies = F.col("all_found")
    observed = segment_discrepancies * F.col("all_sales")
    expected = total_discrepancies * F.col("transactions")
    share_numerator, share_denominator = Decimal(str(min_share)).as_integer_ratio()
    lift_numerator, lift_denominator = Decimal(str(min_lift)).as_integer_ratio()
    return (
        segments.filter(
            (F.col("open_columns") < len(_SEGMENT_COLUMNS)) & (total_discrepancies > 0)
        )
        .filter(
            segment_discrepancies * share_denominator
            >= total_discrepancies * share_numerator
        )
        .filter(observed * lift_denominator >= expected * lift_numerator)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .select(*_SEGMENT_COLUMNS, "transactions", "discrepancies", "lift")
        .orderBy(F.desc("lift"), *_SEGMENT_COLUMNS)
    )
