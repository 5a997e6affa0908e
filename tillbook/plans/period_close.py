"""Run the end-to-end period close as a resumable two-stage pipeline."""

from decimal import Decimal

from pyspark.sql import SparkSession

from tillbook.plans.ledger_build import build_ledger
from tillbook.plans.reconciliation import Report, run_reconciliation
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.tables import LEDGER_TABLE, SELLERS_TABLE, fingerprint


def close_period(
    spark: SparkSession,
    feed_path: str,
    sellers_path: str,
    period_dir: str,
    threshold: Decimal | float = 0,
    *,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
) -> Report:
    """Settle a feed into ``<period_dir>/books``, then reconcile into ``<period_dir>/report``.

    Each stage records its inputs and parameters as lineage metadata in its release ``notes``. A
    rerun skips any stage whose lineage is unchanged, so it resumes after a failure but recomputes
    when an input file, the policy or the threshold has changed.
    """
    ledger_dir = f"{period_dir}/books"
    report_dir = f"{period_dir}/report"
    ledger_output = OutputFolder(spark, ledger_dir)
    report_output = OutputFolder(spark, report_dir)

    ledger_lineage = {
        "inputs": fingerprint(spark, feed_path, sellers_path),
        "policy": repr(policy),
    }
    if ledger_output.current().notes != ledger_lineage:
        build_ledger(
            spark,
            feed_path,
            sellers_path,
            ledger_dir,
            csv_copies=False,
            policy=policy,
            notes=ledger_lineage,
        )

    report_lineage = ledger_lineage | {
        "books_release": ledger_output.current().number,
        "threshold": str(threshold),
        "format": fmt,
    }
    if report_output.current().notes != report_lineage:
        run_reconciliation(
            spark,
            f"{ledger_dir}/{LEDGER_TABLE}",
            f"{ledger_dir}/{SELLERS_TABLE}",
            report_dir,
            threshold,
            fmt=fmt,
            policy=policy,
            notes=report_lineage,
        )
    return Report(report_output.current(), policy)
