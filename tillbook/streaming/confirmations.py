"""Confirm released payouts against the stream of bank payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.actions import run_concurrently
from tillbook.distributed.joins import has_skewed_keys, prefilter_by_keys
from tillbook.operators.bank import (
    confirm_payouts,
    filter_due_payouts,
    filter_referenced_payments,
)
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.sources.scratch import materialized
from tillbook.streaming.runtime import publish_batches

CONFIRMATIONS = KeyedTable(
    "confirmations", keys=("transaction_id",), version=("batch_id",)
)
PAYMENTS = KeyedTable(
    "payments", keys=("transaction_id", "payment_id"), version=("paid_at",)
)

_PAYOUT_COLUMNS = ("transaction_id", "seller_id", "transaction_date", "net_payout")
LEDGER_COLUMNS = (*_PAYOUT_COLUMNS, "status")
PAYMENT_COLUMNS = ("payment_id", "transaction_id", "paid_at", "paid_amount", "outcome")


def start_payment_confirmation(
    ledger: DataFrame,
    payments: DataFrame,
    output_dir: str,
    *,
    within_days: int = 14,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``confirmations`` in ``output_dir`` from ledger and payment streams.

    Each micro-batch runs ``confirm_payouts`` on the payouts that are new or have new payments, using
    their full payment history. Either side may therefore arrive first, and duplicates have no effect.
    """

    def process_batch(draft: DraftRelease, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, "batch") as materialized_batch:
            confirm_and_upsert(draft, materialized_batch, batch_id)

    def confirm_and_upsert(
        draft: DraftRelease, batch: DataFrame, batch_id: int
    ) -> None:
        payouts = batch.filter("payment_id IS NULL").select(*_PAYOUT_COLUMNS)
        new_payments = payment_history = batch.filter("payment_id IS NOT NULL").select(
            *PAYMENT_COLUMNS
        )
        if PAYMENTS.name in draft:
            payment_history = payment_history.unionByName(
                PAYMENTS.versions_near(draft, batch)
            )
        is_balanced = not has_skewed_keys(payment_history, "transaction_id")
        if CONFIRMATIONS.name in draft:
            payouts = payouts.union(
                CONFIRMATIONS.read_keys(draft, new_payments).select(*_PAYOUT_COLUMNS)
            )
            # confirm_payouts drops duplicates and unrelated payments, so avoid an extra shuffle here.
            payment_history = prefilter_by_keys(
                payment_history, batch, "transaction_id"
            )
        if is_balanced:
            # Repartition once so deduplication, aggregation and the join share a single shuffle.
            payment_history = payment_history.repartition("transaction_id")
        confirmations = confirm_payouts(
            payouts, payment_history, within_days
        ).withColumn("batch_id", F.lit(batch_id))
        run_concurrently(
            draft.spark,
            lambda: CONFIRMATIONS.merge(draft, confirmations, few_per_key=True),
            lambda: PAYMENTS.merge(draft, new_payments, few_per_key=is_balanced),
        )

    due_payouts = filter_due_payouts(ledger)
    referenced_payments = filter_referenced_payments(payments).select(*PAYMENT_COLUMNS)
    combined = due_payouts.select(*_PAYOUT_COLUMNS).unionByName(
        referenced_payments, allowMissingColumns=True
    )
    return publish_batches(combined, output_dir, process_batch, every=every)


def read_confirmations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the confirmation status of every released payout as of the latest micro-batch."""
    confirmations = CONFIRMATIONS.read(OutputFolder(spark, output_dir).current())
    return confirmations.drop("transaction_date", "batch_id")
