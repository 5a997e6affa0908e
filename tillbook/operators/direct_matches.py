"""Match unreferenced payments to open sales by narration or amount, at most one payment per sale.

Payments and sales store their amount in the ``paise`` column. Each match has a ``payment_id`` and
a ``transaction_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.operators.lump_batches import AMOUNT_KEYS
from tillbook.operators.unreferenced import extract_narration_ids
from tillbook.sources.scratch import materialize


def match_by_narration(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each payment to the payee's open sales referenced in its ``narration``.

    Only sales dated on or before the payment qualify, and ``named_paise`` is their total amount.
    A payment may be less than that total for a single sale (e.g. after a bank charge), but not
    for multiple sales. If two payments reference the same sale, the closer amount wins, with ties
    broken by the earlier payment. All of the other payment's references are discarded.
    """
    references = payments.withColumn(
        "transaction_id", F.explode(extract_narration_ids())
    ).drop("narration")
    sale_prices = sales.withColumnRenamed("paise", "price")
    candidates = lookup_join(
        references, sale_prices, ["seller_id", "transaction_id"], spread_by="payment_id"
    )
    # collect_list is bounded here: a narration holds at most a few hundred ids.
    candidates = (
        candidates.filter("transaction_date <= date(paid_at)")
        .groupBy("payment_id", "paid_at", "paise")
        .agg(
            F.collect_list("transaction_id").alias("named"),
            F.sum("price").alias("named_paise"),
        )
        .filter("size(named) = 1 OR named_paise <= paise")
        .selectExpr(
            "explode(named) AS transaction_id",
            """struct(abs(paise - named_paise), paid_at, payment_id, named_paise,
                      size(named) AS claimed) AS claim""",
        )
    )
    return (
        candidates.groupBy("transaction_id")
        .agg(F.min("claim").alias("claim"))
        .groupBy("claim")
        .agg(F.collect_list("transaction_id").alias("won"))
        .filter("size(won) = claim.claimed")
        .selectExpr(
            "claim.payment_id", "explode(won) AS transaction_id", "claim.named_paise"
        )
    )


def match_by_amount(
    payments: DataFrame, sales: DataFrame, max_delay_days: int
) -> DataFrame:
    """Match payments to sales with the same seller and amount in FIFO order.

    Each payment matches the oldest unmatched sale at most ``max_delay_days`` before it. Payments
    and sales are numbered per seller and amount, and the offsets between the two sequences are
    computed from daily counts. This avoids skew: the rows for a common amount never all land in
    one task.
    """
    sales = lookup_join(
        sales,
        payments.select(*AMOUNT_KEYS).distinct(),
        AMOUNT_KEYS,
        spread_by="transaction_id",
    )
    events = sales.selectExpr(
        *AMOUNT_KEYS, "transaction_date AS day", "transaction_id"
    ).unionByName(
        payments.selectExpr(*AMOUNT_KEYS, "date(paid_at) AS day", "payment_id"),
        allowMissingColumns=True,
    )
    numbered_events = with_running_aggregates(
        materialize(events, "same-price"),
        group_by=AMOUNT_KEYS,
        order_by=["day", "payment_id", "transaction_id"],
        sums={
            "sale_no": F.expr("int(transaction_id IS NOT NULL)"),
            "payment_no": F.expr("int(payment_id IS NOT NULL)"),
        },
    )
    numbered_events = materialize(numbered_events, "same-price")
    daily_offsets = _compute_daily_match_offsets(numbered_events, max_delay_days)
    payment_events = numbered_events.dropna(subset="payment_id")
    payment_events = lookup_join(
        payment_events, daily_offsets, [*AMOUNT_KEYS, "day"], spread_by="payment_id"
    )
    payment_events = payment_events.filter("payment_no + lead <= gone")
    payment_events = payment_events.selectExpr(
        *AMOUNT_KEYS, "payment_no + lead AS sale_no", "payment_id"
    )
    sale_events = numbered_events.dropna(subset="transaction_id").select(
        *AMOUNT_KEYS, "sale_no", "transaction_id"
    )
    return payment_events.join(sale_events, [*AMOUNT_KEYS, "sale_no"]).select(
        "payment_id", "transaction_id"
    )


def _compute_daily_match_offsets(
    numbered_events: DataFrame, max_delay_days: int
) -> DataFrame:
    """Per seller, amount and payment day, compute ``lead``, the offset from ``payment_no`` to the
    matching ``sale_no``, and ``gone``, the number of sales matched or expired by end of day.
    """
    daily_counts = numbered_events.groupBy(*AMOUNT_KEYS, "day").agg(
        F.max("sale_no").alias("sales_so_far"),
        F.count("payment_id").alias("payments"),
        F.expr("max(payment_no) - count(payment_id) AS payments_before"),
    )
    sorted_days_sql = (
        "sort_array(collect_list(struct(day, sales_so_far, payments, payments_before)))"
    )
    expired_counts_sql = f"filter(days, old -> datediff(today.day, old.day) > {max_delay_days}).sales_so_far"
    start_sql = f"greatest(0L, array_max(turns.gone), array_max({expired_counts_sql}))"
    offsets_sql = f"""inline(aggregate(
        filter(days, today -> today.payments > 0),
        CAST(array() AS array<struct<day date, lead long, gone long>>),
        (turns, today) -> array_append(turns, named_struct(
            'day', today.day,
            'lead', {start_sql} - today.payments_before,
            'gone', least({start_sql} + today.payments, today.sales_so_far)))))"""
    return (
        daily_counts.groupBy(*AMOUNT_KEYS)
        .agg(F.expr(sorted_days_sql).alias("days"))
        .selectExpr(*AMOUNT_KEYS, offsets_sql)
    )
