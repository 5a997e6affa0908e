"""Streaming settlement of the sales feed into the payout ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.actions import run_concurrently
from tillbook.operators import settlement
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.sources.tables import LEDGER_TABLE, QUARANTINE
from tillbook.streaming.runtime import publish_batches

LIVE_LEDGER = KeyedTable(
    LEDGER_TABLE, keys=("transaction_id",), version=("revision",), live="reason IS NULL"
)


def start_settlement(
    feed: DataFrame,
    sellers: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Upsert a feed stream into ``payout_ledger`` and ``rejected_sales`` in ``output_dir``.

    The highest revision of each sale is kept, regardless of arrival order. If it is rejected, the
    sale is removed from the ledger. Batch jobs can read the ledger at ``<output_dir>/payout_ledger``.
    """

    def process_batch(draft: DraftRelease, batch: DataFrame, _: int) -> None:
        evaluated = settlement.evaluate_sales(batch, sellers, policy)
        ledger_updates = evaluated.select(*schemas.LEDGER.names, "revision", "reason")
        run_concurrently(
            draft.spark,
            lambda: LIVE_LEDGER.merge(draft, ledger_updates),
            lambda: QUARANTINE.merge(draft, settlement.rejected(batch)),
        )

    return publish_batches(feed, output_dir, process_batch, every=every)


def read_live_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ledger as of the latest micro-batch, including each row's source ``revision``."""
    return LIVE_LEDGER.read(OutputFolder(spark, output_dir).current()).drop("reason")
