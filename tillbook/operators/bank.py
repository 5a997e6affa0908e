"""Reconcile the ledger against bank payments that reference a sale."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.distributed.repeats import find_duplicate_candidates
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, total
from tillbook.functions.settlement import expected_payout
from tillbook.operators.totals import with_seller_profile
from tillbook.policy import RELEASED_STATUSES
from tillbook.sources.scratch import materialize

PAID = "Paid"

_DELAY_PERCENTILES = (50, 90, 99)


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    """Return successful payment attempts. Duplicate rows from the bank are not removed."""
    return payments.filter(F.col("outcome") == PAID)


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate payments, selecting only ``payment_id`` and ``columns`` before the shuffle."""
    return payments.select("payment_id", *columns).distinct()


def filter_referenced_payments(payments: DataFrame) -> DataFrame:
    """Return successful payments that reference a sale."""
    return filter_successful_payments(payments).filter("transaction_id IS NOT NULL")


def filter_due_payouts(ledger: DataFrame) -> DataFrame:
    """Return the sales due for payment: those that are released and have a positive payout."""
    return ledger.filter(
        F.col("status").isin(*RELEASED_STATUSES) & (F.col("net_payout") > 0)
    )


def sum_payments_by_sale(payments: DataFrame) -> DataFrame:
    """Return the signed sum of the payments that reference each sale, as ``paid_amount``."""
    referenced_payments = deduplicate_payments(
        filter_referenced_payments(payments), "transaction_id", "paid_amount"
    )
    return referenced_payments.groupBy("transaction_id").agg(
        F.sum("paid_amount").alias("paid_amount")
    )


def derive_discrepancy(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each paid sale's discrepancy from bank payments, ignoring the one in the ledger."""
    return (
        ledger.select(
            "transaction_id",
            expected_payout().cast(TOTAL_TYPE).alias("expected_payout"),
        )
        .join(sum_payments_by_sale(payments), "transaction_id")
        .withColumn(
            "discrepancy_amount",
            F.expr("paid_amount - expected_payout").cast(TOTAL_TYPE),
        )
        .withColumn("is_flagged", F.expr("discrepancy_amount != 0"))
    )


def find_payment_exceptions(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return sales where the ledger and bank disagree, with the first matching exception type."""
    paid_by_sale = (
        deduplicate_payments(
            filter_referenced_payments(payments),
            "transaction_id",
            "seller_id",
            "paid_amount",
        )
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("paid_amount").alias("paid_amount"),
            # All payees match the sale's seller if and only if both the min and max payee do.
            F.min("seller_id").alias("least_payee"),
            F.max("seller_id").alias("greatest_payee"),
        )
    )
    is_released = F.col("status").isin(*RELEASED_STATUSES)
    exception_type = (
        F.when(F.isnull("status"), "unknown_sale")
        .when(
            F.expr("least_payee != seller_id OR greatest_payee != seller_id"),
            "wrong_seller",
        )
        .when(F.expr("payments = 0 AND due_amount != 0"), "unpaid")
        .when(~is_released & F.expr("paid_amount != 0"), "not_due")
        .when(F.expr("paid_amount > due_amount"), "overpaid")
        .when(F.expr("paid_amount < due_amount"), "underpaid")
    )
    return (
        ledger.join(paid_by_sale, "transaction_id", "full")
        .withColumns(
            {
                "due_amount": F.when(is_released, F.col("net_payout"))
                .otherwise(0)
                .cast(TOTAL_TYPE),
                "payments": coalesce_zero("payments"),
                "paid_amount": coalesce_zero("paid_amount"),
            }
        )
        .select(
            "transaction_id",
            "seller_id",
            exception_type.alias("exception_type"),
            "due_amount",
            "payments",
            "paid_amount",
            F.expr("paid_amount - due_amount").cast(TOTAL_TYPE).alias("difference"),
        )
        .filter("exception_type IS NOT NULL")
    )


def confirm_payouts(
    payouts: DataFrame, payments: DataFrame, within_days: int = 14
) -> DataFrame:
    """Check whether each payout was paid within ``within_days`` days, counting the sale date.

    A payout is ``confirmed`` if the payments in that window sum to it, ``missing`` if there are
    none, and a ``mismatch`` otherwise. Payments are pre-aggregated by day to limit join skew when
    many payments reference the same sale.
    """
    daily_payments = (
        deduplicate_payments(
            filter_referenced_payments(payments),
            "transaction_id",
            "paid_at",
            "paid_amount",
        )
        .groupBy("transaction_id", F.to_date("paid_at").alias("paid_on"))
        .agg(
            F.sum("paid_amount").alias("paid_amount"), F.min("paid_at").alias("paid_at")
        )
    )
    is_on_time = F.datediff("paid_on", "transaction_date").between(0, within_days - 1)
    confirmation_status = (
        F.when(F.isnull("first_paid_at"), "missing")
        .when(F.expr("paid_in_time = net_payout"), "confirmed")
        .otherwise("mismatch")
    )
    return (
        payouts.join(daily_payments, "transaction_id", "left")
        .groupBy("transaction_id", "seller_id", "transaction_date", "net_payout")
        .agg(
            total("paid_amount", where=is_on_time).alias("paid_in_time"),
            F.min(F.when(is_on_time, F.col("paid_at"))).alias("first_paid_at"),
        )
        .withColumn("confirmation", confirmation_status)
    )


def find_duplicate_payments(
    payments: DataFrame, within: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Return payments made at most ``within`` after another with the same sale and amount.

    An aggregation first finds the few duplicate candidates, so only those rows are sorted.
    """
    duplicate_keys = ["transaction_id", "paid_amount"]
    outgoing_payments = filter_referenced_payments(payments).filter("paid_amount > 0")
    candidates = find_duplicate_candidates(
        outgoing_payments, duplicate_keys, spread_by="payment_id"
    )
    with_previous = with_running_aggregates(
        materialize(
            deduplicate_payments(candidates, *duplicate_keys, "seller_id", "paid_at"),
            "suspects",
        ),
        group_by=duplicate_keys,
        order_by=["paid_at", "payment_id"],
        previous={
            "previous_payment_id": F.col("payment_id"),
            "previous_paid_at": F.col("paid_at"),
        },
    )
    return with_previous.filter(
        F.expr("paid_at - previous_paid_at") <= F.lit(within)
    ).select(
        "payment_id",
        "previous_payment_id",
        "transaction_id",
        "seller_id",
        "paid_amount",
        "paid_at",
        "previous_paid_at",
    )


def compute_delay_percentiles(
    ledger: DataFrame, payments: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute percentiles of the days from sale to first payment, by tier and payment method.

    Delays are whole days, so a histogram gives exact percentiles without sorting the sales.
    """
    first_payment_dates = (
        filter_referenced_payments(payments)
        .filter("paid_amount > 0")
        .groupBy("transaction_id")
        .agg(F.min(F.to_date("paid_at")).alias("paid_on"))
    )
    histogram = (
        with_seller_profile(ledger, sellers, "tier")
        .join(first_payment_dates, "transaction_id")
        .groupBy(
            "tier",
            "payment_method",
            F.datediff("paid_on", "transaction_date").alias("days"),
        )
        .count()
    )
    group_window = Window.partitionBy("tier", "payment_method")
    return (
        histogram.withColumn("paid_sales", F.sum("count").over(group_window))
        .withColumn("paid_by_then", F.sum("count").over(group_window.orderBy("days")))
        .groupBy("tier", "payment_method", "paid_sales")
        .agg(
            *(
                F.expr(
                    f"min(if(100 * paid_by_then >= {p} * paid_sales, days, NULL)) AS p{p}_days"
                )
                for p in _DELAY_PERCENTILES
            ),
            F.max("days").alias("max_days"),
        )
    )
