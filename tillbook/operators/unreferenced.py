"""Match payments that have no transaction ID to a sale, or allocate them to open sales (FIFO)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.bank import (
    filter_due_payouts,
    deduplicate_payments,
    filter_referenced_payments,
    filter_successful_payments,
)
from tillbook.sources.scratch import materialize

_TXN_ID_DIGITS_PATTERN = "(?<=[Tt][Xx][Nn])[0-9]+"


def filter_unreferenced_payments(payments: DataFrame) -> DataFrame:
    """Return successful payments that have no transaction ID."""
    return filter_successful_payments(payments).filter("transaction_id IS NULL")


def narrated_id() -> Column:
    """Extract the first transaction ID from the narration, in upper case; null if there is none."""
    return F.concat(
        F.lit("TXN"), F.regexp_substr("narration", F.lit(_TXN_ID_DIGITS_PATTERN))
    )


def extract_narration_ids() -> Column:
    """Extract all distinct transaction IDs from the narration, in upper case."""
    id_digits = F.array_distinct(
        F.regexp_extract_all("narration", F.lit(_TXN_ID_DIGITS_PATTERN), 0)
    )
    return F.transform(id_digits, lambda digits: F.concat(F.lit("TXN"), digits))


def find_unpaid_sales(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return sales that are not referenced by any successful payment."""
    paid_ids = filter_referenced_payments(payments).select("transaction_id").distinct()
    return ledger.join(paid_ids, "transaction_id", "left_anti")


def open_sales(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Return released, positive payouts with a seller ID that no successful payment references."""
    return find_unpaid_sales(
        filter_due_payouts(ledger).filter("seller_id IS NOT NULL"), payments
    ).select("seller_id", "transaction_date", "transaction_id", "net_payout")


def trace_payments(
    ledger: DataFrame, payments: DataFrame, max_delay_days: int = 30
) -> DataFrame:
    """Match each unreferenced payment to a sale by narration or by amount.

    ``match_kind`` is ``narration`` if the narration references a ledger sale. Otherwise
    ``candidates`` counts the seller's unpaid sales of that amount in the ``max_delay_days`` before
    the payment, and the kind is ``amount`` for one, ``ambiguous`` for several or ``none`` for zero.

    Candidates are pre-aggregated by day before the join, which avoids a many-to-many row explosion
    for common amounts.
    """
    unreferenced = filter_unreferenced_payments(payments).withColumns(
        {"narrated_id": narrated_id(), "paid_on": F.to_date("paid_at")}
    )
    join_keys = ["seller_id", "paid_amount"]
    unreferenced = materialize(
        deduplicate_payments(unreferenced, *join_keys, "paid_on", "narrated_id"), "lost"
    )
    sales = ledger.withColumnRenamed("net_payout", "paid_amount")

    narration_matches = sales.selectExpr(
        "transaction_id AS narrated_id", "true AS is_named"
    ).join(unreferenced.select("narrated_id").distinct(), "narrated_id", "left_semi")
    amount_matches = (
        find_unpaid_sales(
            lookup_join(
                sales,
                unreferenced.select(*join_keys).distinct(),
                join_keys,
                spread_by="transaction_id",
            ),
            payments,
        )
        .groupBy(*join_keys, "transaction_date")
        .agg(F.count("*").alias("sales"), F.min("transaction_id").alias("sale_id"))
        .groupBy(*join_keys)
        .agg(F.expr("collect_list(struct(transaction_date, sales, sale_id)) AS days"))
    )
    enriched = lookup_join(
        unreferenced,
        materialize(narration_matches, "named"),
        "narrated_id",
        spread_by="payment_id",
        how="left",
    )
    enriched = lookup_join(
        enriched,
        materialize(amount_matches, "same-price"),
        join_keys,
        spread_by="payment_id",
        how="left",
    )
    days_in_range = F.filter(
        "days",
        lambda day: F.datediff("paid_on", day.transaction_date).between(
            0, max_delay_days
        ),
    )
    return (
        enriched.withColumn("days", days_in_range)
        .withColumn(
            "found", F.expr("coalesce(aggregate(days.sales, 0L, (a, b) -> a + b), 0)")
        )
        .selectExpr(
            "payment_id",
            """CASE WHEN is_named THEN 'narration' WHEN found = 1 THEN 'amount'
                    WHEN found > 1 THEN 'ambiguous' ELSE 'none' END AS match_kind""",
            "if(is_named, 1, found) AS candidates",
            """CASE WHEN is_named THEN narrated_id WHEN found = 1 THEN days[0].sale_id
               END AS transaction_id""",
        )
    )


def allocate_oldest_first(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each seller's unreferenced payments to its open sales in FIFO order.

    Any unallocated remainder of a payment gets a row with a null ``transaction_id``.

    Running totals map a seller's payments, and separately its sales, to consecutive intervals; a
    payment covers a sale where their intervals overlap. Every overlap begins at the start of one of
    the two, so a single sweep over the start points finds them all without a range join.
    """
    unreferenced = filter_unreferenced_payments(payments).filter("paid_amount > 0")
    payment_entries = deduplicate_payments(
        unreferenced, "seller_id", "paid_at", "paid_amount"
    ).selectExpr(
        "seller_id",
        "true AS is_payment",
        "paid_at",
        "payment_id",
        "paid_amount AS amount",
    )
    sale_entries = open_sales(ledger, payments).withColumnRenamed(
        "net_payout", "amount"
    )
    # Add an unbounded interval after each seller's last sale to absorb any unallocated remainder.
    overflow = unreferenced.selectExpr(
        "seller_id", "true AS is_overflow", "0 AS amount"
    ).distinct()
    sale_entries = sale_entries.unionByName(overflow, allowMissingColumns=True)
    entries = payment_entries.unionByName(
        sale_entries.withColumn("is_payment", F.lit(False)), allowMissingColumns=True
    )
    intervals = with_running_aggregates(
        materialize(entries, "entries"),
        group_by=["seller_id", "is_payment"],
        order_by=[
            "is_overflow",
            "paid_at",
            "payment_id",
            "transaction_date",
            "transaction_id",
        ],
        sums={"through": F.col("amount")},
    ).selectExpr(
        "seller_id",
        "is_payment",
        "payment_id",
        "transaction_id",
        "through - amount AS start",
        "if(is_overflow, NULL, through) AS stop",
    )
    interval_pairs = with_running_aggregates(
        materialize(intervals, "stretches"),
        group_by=["seller_id"],
        order_by=["start", "is_payment"],
        maxima={
            "payment": F.expr("if(is_payment, struct(start, stop, payment_id), NULL)"),
            "sale": F.expr("if(is_payment, NULL, struct(start, stop, transaction_id))"),
        },
    )
    return (
        interval_pairs.withColumn(
            "overlap", F.expr("least(payment.stop, sale.stop) - start")
        )
        .filter("payment IS NOT NULL AND overlap > 0")
        .select(
            "payment.payment_id",
            "sale.transaction_id",
            "seller_id",
            F.col("overlap").cast(MONEY_TYPE).alias("allocated_amount"),
        )
    )
