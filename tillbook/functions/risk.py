"""Seller risk expressions over ledger totals (see ``tillbook.operators.totals``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import as_column, percent
from tillbook.policy import (
    DEFAULT_POLICY,
    DISCREPANCY,
    ON_HOLD,
    PENDING,
    RISK_TIERS,
    Policy,
)


def refund_rate() -> Column:
    """Return refunds as a percentage of GMV, by amount rather than by transaction count."""
    return percent("total_refunds", "total_gmv")


def sale_risk_points(status: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the risk points for a single sale based on its status."""
    status = as_column(status)
    return (
        F.when(status == DISCREPANCY, policy.discrepancy_points)
        .when(status == ON_HOLD, policy.on_hold_points)
        .when(status == PENDING, policy.pending_points)
        .otherwise(0)
    )


def risk_points(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the total risk points from an aggregated row's status counts."""
    return (
        F.col("discrepancy_count") * policy.discrepancy_points
        + F.col("on_hold_count") * policy.on_hold_points
        + F.col("pending_count") * policy.pending_points
    )


def risk_score(
    points: Column, refund_pct: Column | str, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Add a penalty to ``points`` if the refund rate, as rounded for reports, exceeds the limit."""
    penalty = F.when(
        as_column(refund_pct) > policy.high_refund_pct, policy.high_refund_points
    )
    return points + penalty.otherwise(0)


def risk_tier(score: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Map a score to its risk tier; null above the policy's ceiling."""
    score = as_column(score)
    upper_bounds = (*policy.risk_tier_tops, policy.risk_ceiling)
    conditions = [
        score.isNotNull() if bound is None else score <= bound for bound in upper_bounds
    ]
    return F.coalesce(
        *(F.when(condition, tier) for condition, tier in zip(conditions, RISK_TIERS))
    )
