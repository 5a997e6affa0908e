"""Build the ledger tables from a raw sales feed."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.actions import run_concurrently
from tillbook.functions.money import percent, total
from tillbook.operators import settlement
from tillbook.operators.controls import require_unique_sellers
from tillbook.operators.totals import with_seller_profile
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import (
    LEDGER_TABLE,
    REJECTED_TABLE,
    REVISIONS,
    SELLERS_TABLE,
    read_table,
)

CONTROL_TABLE = "control_totals"
LEDGER_CSV_TABLE = "payout_ledger_csv"
SELLERS_CSV_TABLE = "sellers_csv"


def build_ledger(
    spark: SparkSession,
    feed_path: str,
    sellers_path: str,
    ledger_dir: str,
    *,
    csv_copies: bool = True,
    policy: Policy = DEFAULT_POLICY,
    notes: dict[str, Any] | None = None,
) -> DataFrame:
    """Settle a feed, overwrite the tables in ``ledger_dir`` and return the control totals.

    The release contains ``payout_ledger`` (partitioned by month), ``sellers``, ``rejected_sales``
    (with rejection reasons), ``revisions`` (of the settled sales) and ``control_totals``. If
    ``csv_copies`` is set, it also contains ``payout_ledger_csv`` and ``sellers_csv``. Publishing
    is atomic, so a failed run leaves the existing tables unchanged.
    """
    settled, rejected, sellers = settle_feed(spark, feed_path, sellers_path, policy)
    ledger = settled.select(*schemas.LEDGER.names)
    csv_tables = (
        {LEDGER_CSV_TABLE: ledger, SELLERS_CSV_TABLE: sellers} if csv_copies else {}
    )

    with OutputFolder(spark, ledger_dir).publishing(notes, from_scratch=True) as draft:
        run_concurrently(
            spark,
            lambda: replace_tables(draft, ledger, sellers),
            lambda: draft.replace(REJECTED_TABLE, rejected),
            lambda: REVISIONS.merge(
                draft, settled.select("transaction_id", "revision")
            ),
            lambda: draft.replace_all(csv_tables, "csv"),
        )
        return draft.replace(CONTROL_TABLE, _compute_stored_totals(draft, settled))


def settle_feed(
    spark: SparkSession, feed_path: str, sellers_path: str, policy: Policy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settle a feed and return the settled sales, rejected sales and validated sellers.

    The latest revisions are materialized with their seller tiers, so reusing the results does not
    repeat the shuffle.
    """
    feed = read_table(spark, feed_path, schemas.FEED)
    sellers = read_table(spark, sellers_path, schemas.SELLERS)
    latest = settlement.get_latest_revisions(feed)
    enriched = with_seller_profile(latest, sellers, "tier", how="left", keys_from=feed)
    sales, _ = run_concurrently(
        spark,
        lambda: materialize(enriched, "sales"),
        lambda: require_unique_sellers(sellers),
    )
    settled = settlement.apply_settlement_rules(sales, policy).filter("reason IS NULL")
    return settled, settlement.rejected(sales.select(*feed.columns)), sellers


def replace_tables(draft: DraftRelease, ledger: DataFrame, sellers: DataFrame) -> None:
    """Overwrite the ledger and sellers tables, partitioning the ledger by month for pruning."""
    run_concurrently(
        draft.spark,
        lambda: draft.replace_partitions(LEDGER_TABLE, ledger, "month"),
        lambda: draft.replace(SELLERS_TABLE, sellers),
    )


def _compute_stored_totals(draft: DraftRelease, settled: DataFrame) -> DataFrame:
    """Compute control totals from the written tables.

    The flagged row count comes from ``settled`` instead, because flags are not persisted.
    """

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    totals = draft.read(LEDGER_TABLE).agg(
        F.count("*").alias("transactions"),
        total("gmv").alias("total_gmv"),
        total("net_payout").alias("total_net_payout"),
    )
    return totals.withColumn(
        "flagged_rows", count_rows(settled.filter("is_flagged"))
    ).select(
        "transactions",
        count_rows(draft.read(REJECTED_TABLE)).alias("rejected"),
        count_rows(draft.read(SELLERS_TABLE)).alias("sellers"),
        "flagged_rows",
        percent("flagged_rows", "transactions").alias("flagged_pct"),
        "total_gmv",
        "total_net_payout",
    )
