"""Settlement rules for computing the payout of a single sale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TYPE, RATE_TYPE, as_column, coalesce_zero
from tillbook.policy import (
    DEFAULT_POLICY,
    DISCREPANCY,
    ON_HOLD,
    OVERPAYMENT,
    PENDING,
    PROCESSED,
    UNDERPAYMENT,
    Policy,
)


def commission_rate(tier: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Look up a tier's rate by exact name; unknown or null tiers get the standard rate."""
    tier = as_column(tier)
    tier_rates = [
        F.when(tier == name, rate) for name, rate in policy.commission_rates.items()
    ]
    return F.coalesce(*tier_rates, F.lit(policy.standard_rate)).cast(RATE_TYPE)


def commission_amount(gmv: Column | str, rate: Column | str) -> Column:
    """Return GMV times rate, rounded half to even so that ties favour neither party."""
    return F.bround(as_column(gmv) * as_column(rate), 2).cast(MONEY_TYPE)


def expected_payout() -> Column:
    """Return GMV minus commission, shipping and refunds. Refunds do not reverse the commission."""
    deductions = (
        F.col("commission_amount")
        + coalesce_zero("shipping_fee")
        + coalesce_zero("refund_amount")
    )
    return F.col("gmv") - deductions


def net_payout() -> Column:
    """Return the expected payout plus the signed discrepancy amount."""
    return expected_payout() + coalesce_zero("discrepancy_amount")


def payout_status(
    payout: Column | str, is_flagged: Column | str, is_pending: Column | str
) -> Column:
    """Return the first matching status. A hold takes precedence over, and masks, a discrepancy."""
    return (
        F.when(as_column(payout) < 0, ON_HOLD)
        .when(as_column(is_flagged), DISCREPANCY)
        .when(as_column(is_pending), PENDING)
        .otherwise(PROCESSED)
    )


def discrepancy_type(amount: Column | str) -> Column:
    """Classify a discrepancy as Overpayment if positive, otherwise as Underpayment."""
    return F.when(as_column(amount) > 0, OVERPAYMENT).otherwise(UNDERPAYMENT)


def rejection_reason() -> Column:
    """Return the reason a raw sale cannot be settled; null if it is valid."""
    missing_date = F.isnull("transaction_date")
    missing_gmv = F.isnull("gmv")
    return F.when(missing_date, "missing_transaction_date").when(
        missing_gmv, "missing_gmv"
    )
