"""Seller balance reports: ageing, monthly statements, carried debt and payout instructions.

Window functions run after aggregating by seller and day or month, so the size of each window
partition is bounded by the number of days or months.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_key
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, total
from tillbook.operators.bank import (
    deduplicate_payments,
    sum_payments_by_sale,
    filter_successful_payments,
)
from tillbook.operators.totals import registered
from tillbook.policy import ON_HOLD, PENDING, RELEASED_STATUSES


def compute_unpaid_ageing(
    ledger: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each seller's outstanding amount at the end of ``as_of``, bucketed by sale age.

    Sales on hold are excluded, and an overpaid sale does not offset an unpaid one.
    """
    payable_sales = ledger.filter(
        F.col("status").isin(*RELEASED_STATUSES, PENDING)
        & (F.col("transaction_date") <= as_of)
    )
    paid_by_sale = sum_payments_by_sale(payments.filter(F.to_date("paid_at") <= as_of))
    age_days = F.datediff(F.lit(as_of), "transaction_date")
    return (
        payable_sales.join(paid_by_sale, "transaction_id", "left")
        .withColumn("open", F.col("net_payout") - coalesce_zero("paid_amount"))
        .filter("open > 0")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("open_sales"),
            F.max(age_days).alias("oldest_days"),
            total("open", where=age_days <= 30).alias("open_0_30"),
            total("open", where=age_days.between(31, 60)).alias("open_31_60"),
            total("open", where=age_days.between(61, 90)).alias("open_61_90"),
            total("open", where=age_days > 90).alias("open_over_90"),
            total("open").alias("open_total"),
        )
    )


def build_monthly_statements(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the opening balance, earnings, payments and closing balance per seller and month."""
    sales = ledger.select(
        "seller_id", "month", "gmv", "commission_amount", "net_payout"
    )
    transfers = deduplicate_payments(
        filter_successful_payments(payments), "seller_id", "paid_at", "paid_amount"
    ).select("seller_id", month_key("paid_at").alias("month"), "paid_amount")
    closing_balance = F.expr("sum(earned - paid)").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    return (
        sales.unionByName(transfers, allowMissingColumns=True)
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "month")
        .agg(
            F.count("gmv").alias("transactions"),
            total("gmv").alias("total_gmv"),
            total("commission_amount").alias("total_commission"),
            total("net_payout").alias("earned"),
            total("paid_amount").alias("paid"),
        )
        .withColumn("closing_balance", closing_balance.cast(TOTAL_TYPE))
        .select(
            "seller_id",
            "month",
            "transactions",
            "total_gmv",
            "total_commission",
            F.expr("closing_balance - earned + paid")
            .cast(TOTAL_TYPE)
            .alias("opening_balance"),
            "earned",
            "paid",
            "closing_balance",
        )
    )


def carry_forward_negative_payouts(ledger: DataFrame) -> DataFrame:
    """Return each seller's daily payable amount, net of earlier negative payouts.

    The daily recurrence has a closed form. Payouts are never clawed back, so the cumulative amount
    paid is the running maximum of the cumulative net payout, and the debt is the difference
    between that maximum and the current cumulative net payout.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("transaction_date")
    running_window = seller_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_max = F.greatest(F.max("net_so_far").over(running_window), F.lit(0))
    return (
        ledger.filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "transaction_date")
        .agg(F.sum("net_payout").alias("day_net"))
        .withColumn("net_so_far", F.sum("day_net").over(running_window))
        .withColumn("debt_out", (running_max - F.col("net_so_far")).cast(TOTAL_TYPE))
        .withColumn("debt_in", coalesce_zero(F.lag("debt_out").over(seller_window)))
        .withColumn(
            "payable", F.expr("greatest(day_net - debt_in, 0)").cast(TOTAL_TYPE)
        )
        .select(
            "seller_id", "transaction_date", "day_net", "debt_in", "payable", "debt_out"
        )
    )


def build_payout_instructions(
    ledger: DataFrame, payments: DataFrame, sellers: DataFrame, as_of: date
) -> DataFrame:
    """Return a payout instruction for each seller with a non-zero balance at the end of ``as_of``.

    ``balance`` is the sum of released payouts and negative payouts on hold, minus all payments
    made. ``action`` is ``recover`` for a negative balance. For a positive balance it is ``pay``,
    to the most recently credited account, unless the seller is ``unregistered`` or has
    ``no_account``.
    """
    status = F.col("status")
    payout = F.col("net_payout")
    affects_balance = status.isin(*RELEASED_STATUSES) | (
        (status == ON_HOLD) & (payout < 0)
    )
    earned_by_seller = (
        ledger.filter(affects_balance & (F.col("transaction_date") <= as_of))
        .groupBy("seller_id")
        .agg(total(payout).alias("earned"))
    )
    successful_payments = filter_successful_payments(payments).filter(
        F.to_date("paid_at") <= as_of
    )
    is_account_credit = F.expr("paid_amount > 0 AND account_ref IS NOT NULL")
    recency_key = F.when(is_account_credit, F.struct("paid_at", "payment_id"))
    latest_account = F.max_by("account_ref", recency_key)
    paid_by_seller = (
        deduplicate_payments(
            successful_payments, "seller_id", "account_ref", "paid_at", "paid_amount"
        )
        .groupBy("seller_id")
        .agg(total("paid_amount").alias("paid"), latest_account.alias("account_ref"))
    )
    action = (
        F.when(F.col("balance") < 0, "recover")
        .when(F.isnull("registered"), "unregistered")
        .when(F.isnull("account_ref"), "no_account")
        .otherwise("pay")
    )
    return (
        earned_by_seller.join(paid_by_seller, "seller_id", "full")
        .withColumns({"earned": coalesce_zero("earned"), "paid": coalesce_zero("paid")})
        .withColumn("balance", F.expr("earned - paid").cast(TOTAL_TYPE))
        .filter("seller_id IS NOT NULL AND balance != 0")
        .join(registered(sellers), "seller_id", "left")
        .select(
            "seller_id",
            "earned",
            "paid",
            "balance",
            action.alias("action"),
            "account_ref",
        )
    )
