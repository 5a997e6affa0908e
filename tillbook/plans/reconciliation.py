"""Reconcile the ledger, publish the four-section report and log its alerts."""

import logging
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.actions import run_concurrently
from tillbook.operators import alerts, categories, discrepancies, monthly, risk
from tillbook.operators.controls import compute_control_totals, require_unique_sellers
from tillbook.operators.sellers import seller_reconciliation
from tillbook.operators.totals import totals_by
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.publishing import OutputFolder, Release
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

log = logging.getLogger(__name__)

# Report sections: table name -> (title, column summed for the control total).
SECTIONS = {
    "monthly_summary": ("Monthly Summary", "total_net_payout"),
    "discrepancies": ("Discrepancies", "abs_discrepancy"),
    "seller_reconciliation": ("Seller Reconciliation", "total_payout"),
    "category_performance": ("Category Performance", "total_gmv"),
}


@dataclass(frozen=True)
class Report:
    """A published reconciliation report. All metrics are computed from the written sections."""

    release: Release
    policy: Policy = DEFAULT_POLICY

    def section(self, table: str) -> DataFrame:
        """Read one of the tables listed in ``SECTIONS``."""
        return self.release.read(table)

    def control_totals(self) -> DataFrame:
        """Return the row count and control total of each section."""
        sections = {
            title: (self.section(t), col) for t, (title, col) in SECTIONS.items()
        }
        return compute_control_totals("section", sections)

    def amount_at_risk(self) -> DataFrame:
        """Return the count and total absolute amount of the reported discrepancies."""
        return discrepancies.amount_at_risk(self.section("discrepancies"))

    def risk_tiers(self) -> DataFrame:
        """Count the sellers in each risk tier."""
        return risk.risk_tier_breakdown(self.section("seller_reconciliation"))

    def category_digest(self) -> DataFrame:
        """Return GMV, refund rate and discrepancy count per category."""
        return categories.category_digest(self.section("category_performance"))

    def alerts(self) -> DataFrame:
        """Return the alerts triggered by the report. Alerts are logged but not exported."""
        errors = self.section("discrepancies")
        reconciled = self.section("seller_reconciliation")
        return alerts.generate_report_alerts(errors, reconciled, self.policy)

    def announce(self) -> None:
        """Log the summary metrics at INFO level and each alert at WARNING level."""
        (at_risk,), tier_counts, triggered_alerts = run_concurrently(
            self.release.spark,
            lambda: self.amount_at_risk().collect(),
            lambda: self.risk_tiers().collect(),
            lambda: self.alerts().collect(),
        )
        log.info("%d discrepancies put %s at risk", *at_risk)
        log.info(
            "Sellers by risk tier: %s",
            ", ".join(f"{tier} {n}" for tier, n in tier_counts),
        )
        for category in self.category_digest().toLocalIterator():
            log.info(
                "Category %s: gross value %s, refund rate %s%%, %d discrepancies",
                *category,
            )
        for alert in triggered_alerts:
            log.warning("%s alert, %s: %s. %s.", *alert)


def run_reconciliation(
    spark: SparkSession,
    ledger_at: str,
    sellers_at: str,
    report_dir: str,
    threshold: Decimal | float = 0,
    *,
    months: tuple[str, str] | None = None,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
    notes: dict[str, Any] | None = None,
) -> Report:
    """Reconcile the ledger and atomically overwrite the four report sections in ``report_dir``.

    Only discrepancies larger than ``threshold`` are listed. Risk scores are cumulative counts, so
    ``months`` can limit the run to an inclusive range of booking months; the default is all months.
    ``fmt`` is ``parquet`` or ``csv``. A duplicate seller id raises ``DuplicateSellerError`` before
    any section is written. Summary metrics and alerts are sent to this module's logger.
    """
    ledger = read_table(spark, ledger_at, schemas.LEDGER)
    if months:
        ledger = ledger.filter(ledger.month.between(*months))
    sellers = read_table(spark, sellers_at, schemas.SELLERS)
    # Three sections are derived from these totals, so they share a single scan of the ledger.
    totals, flagged, _ = run_concurrently(
        spark,
        lambda: materialize(totals_by(ledger, "seller_id", "month"), "seller-months"),
        lambda: materialize(discrepancies.flagged_sales(ledger), "flagged-sales"),
        lambda: require_unique_sellers(sellers),
    )
    sections = {
        "monthly_summary": monthly.monthly_payout_summary(totals),
        "discrepancies": discrepancies.detect_discrepancies(
            flagged, sellers, threshold
        ),
        "seller_reconciliation": seller_reconciliation(totals, sellers, policy),
        "category_performance": categories.category_performance(totals, sellers),
    }
    output = OutputFolder(spark, report_dir)
    with output.publishing(notes, from_scratch=True) as draft:
        draft.replace_all(sections, fmt)
        # Log before publishing for at-least-once alerts: a crash may repeat one but cannot lose it.
        Report(draft, policy).announce()
    return Report(output.current(), policy)
