"""Upsert new and corrected sales into the ledger and refresh its monthly summary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.actions import run_concurrently
from tillbook.distributed.joins import prefilter_by_keys
from tillbook.operators.monthly import monthly_payout_summary, restatement
from tillbook.plans.ledger_build import CONTROL_TABLE, LEDGER_CSV_TABLE, settle_feed
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.publishing import OutputFolder, Release
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import LEDGER_TABLE, QUARANTINE, REVISIONS, read_table

SUMMARY_TABLE = "monthly_summary"


@dataclass(frozen=True)
class LedgerMergeResult:
    """The result of merging one feed into the ledger."""

    before: Release
    after: Release
    changes: DataFrame
    months: list[str]

    def ledger(self) -> DataFrame:
        """Return the merged ledger with a ``merge_action`` column: inserted, updated or kept."""
        actions = self.changes.select("transaction_id", "merge_action")
        merged = self.after.read(LEDGER_TABLE)
        is_affected = F.col("month").isin(self.months)
        return (
            merged.filter(is_affected)
            .join(actions, "transaction_id", "left")
            .unionByName(merged.filter(~is_affected), allowMissingColumns=True)
            .fillna({"merge_action": "kept"})
        )

    def restatement(self) -> DataFrame:
        """Compare each month's volume and payout before and after the merge."""
        return restatement(
            _build_monthly_summary(self.before), _build_monthly_summary(self.after)
        )


def store_ledger(
    spark: SparkSession, ledger_path: str, ledger_dir: str, *, keep_summary: bool = True
) -> None:
    """Initialize ``ledger_dir`` with a copy of an existing ledger, partitioned by month.

    Also writes ``monthly_summary`` if ``keep_summary`` is set.
    """
    ledger = read_table(spark, ledger_path, schemas.LEDGER)
    summary = {SUMMARY_TABLE: monthly_payout_summary(ledger)} if keep_summary else {}
    with OutputFolder(spark, ledger_dir).publishing(from_scratch=True) as draft:
        run_concurrently(
            spark,
            lambda: draft.replace_partitions(LEDGER_TABLE, ledger, "month"),
            lambda: draft.replace_all(summary),
        )


def merge_feed(
    spark: SparkSession,
    feed_path: str,
    sellers_path: str,
    ledger_dir: str,
    *,
    keep_summary: bool = True,
    policy: Policy = DEFAULT_POLICY,
) -> LedgerMergeResult:
    """Settle a feed and upsert it into a ledger created by ``store_ledger`` or ``build_ledger``.

    Settled sales are upserted by ``transaction_id`` unless the existing row has a higher revision,
    so feeds can be merged in any order. Rejected sales are written to ``rejected_sales`` and leave
    their existing ledger rows unchanged.

    Only the month partitions that the feed's sales move into or out of are rewritten and, if
    ``keep_summary`` is set, re-aggregated. All changes are published in a single release, which
    drops the stale tables: the ledger CSV copy and control totals from ``build_ledger``, and the
    summary if ``keep_summary`` is false.
    """
    output = OutputFolder(spark, ledger_dir)
    before = output.current()
    settled, rejected, _ = settle_feed(spark, feed_path, sellers_path, policy)
    revisions = settled.select("transaction_id", "revision")
    settled = _drop_stale_revisions(settled, before).select(*schemas.LEDGER.names)
    with output.publishing() as draft:
        ledger = draft.read(LEDGER_TABLE)
        existing = prefilter_by_keys(ledger, settled, "transaction_id")
        changes, *_ = run_concurrently(
            spark,
            lambda: materialize(_lookup_month_partitions(settled, existing), "changes"),
            lambda: QUARANTINE.merge(draft, rejected),
            lambda: REVISIONS.merge(draft, revisions),
        )
        months = _get_affected_months(changes)
        is_affected = F.col("month").isin(months)
        rows = (
            ledger.filter(is_affected)
            .join(changes, "transaction_id", "left_anti")
            .union(settled)
        )
        merged = draft.replace_partitions(LEDGER_TABLE, rows, "month", months)
        draft.withdraw(LEDGER_CSV_TABLE, CONTROL_TABLE, SUMMARY_TABLE)
        if keep_summary:
            restated = monthly_payout_summary(merged.filter(is_affected))
            draft.replace(
                SUMMARY_TABLE,
                _build_monthly_summary(before).filter(~is_affected).union(restated),
            )
    return LedgerMergeResult(before, output.current(), changes, months)


def _drop_stale_revisions(settled: DataFrame, release: Release) -> DataFrame:
    """Drop sales that already have a higher revision in ``release``."""
    if REVISIONS.name not in release:
        return settled
    stored = REVISIONS.read_keys(release, settled).withColumnRenamed(
        "revision", "booked_revision"
    )
    joined = settled.join(stored, "transaction_id", "left")
    return materialize(
        joined.filter("(booked_revision > revision) IS NOT TRUE"), "current"
    )


def _build_monthly_summary(release: Release) -> DataFrame:
    if SUMMARY_TABLE in release:
        return release.read(SUMMARY_TABLE)
    return monthly_payout_summary(release.read(LEDGER_TABLE))


def _lookup_month_partitions(settled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each settled sale's new and previous month, reading only two ledger columns."""
    stored = ledger.selectExpr(
        "transaction_id", "month AS booked_in", "'updated' AS merge_action"
    )
    joined = settled.select("transaction_id", "month").join(
        stored, "transaction_id", "left"
    )
    return joined.fillna({"merge_action": "inserted"})


def _get_affected_months(changes: DataFrame) -> list[str]:
    return changes.selectExpr(
        "array_union(collect_set(month), collect_set(booked_in))"
    ).first()[0]
