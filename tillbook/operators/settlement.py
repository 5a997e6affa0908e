"""Settlement: transform the raw sales feed into ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.latest import get_latest_by_key
from tillbook.functions import settlement as rules
from tillbook.functions.dates import month_key
from tillbook.functions.money import MONEY_TYPE, coalesce_zero, percent, total
from tillbook.operators.totals import with_seller_profile
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Deduplicate sales by transaction ID, keeping the highest revision."""
    return get_latest_by_key(feed, ["transaction_id"], ["revision"])


def apply_settlement_rules(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the derived ledger columns to raw sales that already include the seller's ``tier``.

    Null fees, refunds and discrepancy amounts default to 0. Sales that cannot be settled are kept
    and given a rejection ``reason``, which is null for valid sales.
    """
    optional_columns = ("shipping_fee", "refund_amount", "discrepancy_amount")
    return (
        sales.withColumns(
            {
                **{name: coalesce_zero(name) for name in optional_columns},
                "reason": rules.rejection_reason(),
                "month": month_key("transaction_date"),
                "commission_rate": rules.commission_rate("tier", policy),
            }
        )
        .withColumn(
            "commission_amount", rules.commission_amount("gmv", "commission_rate")
        )
        .withColumn("net_payout", rules.net_payout().cast(MONEY_TYPE))
        .withColumn(
            "status", rules.payout_status("net_payout", "is_flagged", "is_pending")
        )
    )


def evaluate_sales(
    sales: DataFrame,
    sellers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Look up each sale's tier via ``with_seller_profile``, then run ``apply_settlement_rules``."""
    sales_with_tier = with_seller_profile(
        sales, sellers, "tier", how="left", keys_from=keys_from
    )
    return apply_settlement_rules(sales_with_tier, policy).drop("tier")


def settle(
    sales: DataFrame,
    sellers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the sales that can be settled, with both feed and ledger columns."""
    return (
        evaluate_sales(sales, sellers, policy, keys_from)
        .filter("reason IS NULL")
        .drop("reason")
    )


def rejected(sales: DataFrame) -> DataFrame:
    """Return the raw sales that cannot be settled, each with its rejection ``reason``."""
    return sales.withColumn("reason", rules.rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def settle_ledger(
    feed: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the ledger from a feed, with one row per sale whose latest revision is valid."""
    settled = settle(get_latest_revisions(feed), sellers, policy, keys_from=feed)
    return settled.select(*schemas.LEDGER.names)


def control_totals(settled: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate the output of ``settle`` into one row of totals for validating the run.

    Counts error flags rather than statuses, so errors masked by an on-hold status are included.
    """
    return settled.agg(
        F.count("*").alias("transactions"),
        F.count_if("is_flagged").alias("flagged_rows"),
        total("gmv").alias("total_gmv"),
        total("net_payout").alias("total_net_payout"),
    ).select(
        "transactions",
        sellers.agg(F.count("*")).scalar().alias("sellers"),
        "flagged_rows",
        percent("flagged_rows", "transactions").alias("flagged_pct"),
        "total_gmv",
        "total_net_payout",
    )
