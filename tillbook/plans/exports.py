"""CSV exports of the stored tables and dashboard views."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.actions import run_concurrently
from tillbook.operators import categories, dashboard, discrepancies, monthly
from tillbook.operators.sellers import seller_reconciliation
from tillbook.operators.totals import totals_by
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.files import rows_per_file
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.sources.scratch import materialize_all
from tillbook.sources.tables import LEDGER_TABLE, SELLERS_TABLE, read_table


def export_views(
    spark: SparkSession, views: Mapping[str, DataFrame], export_dir: str
) -> dict[str, DataFrame]:
    """Publish named views as CSV, overwriting earlier exports, and return the exported data."""
    with OutputFolder(spark, export_dir).publishing() as draft:
        return draft.replace_all(views, "csv")


def export_tables(
    spark: SparkSession, ledger_path: str, sellers_path: str, export_dir: str
) -> dict[str, DataFrame]:
    """Publish the ledger and sellers tables as CSV and return the exported data."""
    tables = {
        LEDGER_TABLE: read_table(spark, ledger_path, schemas.LEDGER),
        SELLERS_TABLE: read_table(spark, sellers_path, schemas.SELLERS),
    }

    def export(draft: DraftRelease, table: str) -> DataFrame:
        return draft.replace_csv(
            table, tables[table], rows_per_file(spark, tables[table].count())
        )

    with OutputFolder(spark, export_dir).publishing() as draft:
        return dict(
            zip(
                tables,
                run_concurrently(spark, *(partial(export, draft, t) for t in tables)),
            )
        )


def export_dashboard(
    spark: SparkSession,
    ledger_path: str,
    sellers_path: str,
    export_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Refresh the dashboard's nine CSV exports in one release and return the exported data."""
    ledger = read_table(spark, ledger_path, schemas.LEDGER)
    sellers = read_table(spark, sellers_path, schemas.SELLERS)
    # Seven of the views are derived from these two aggregations.
    totals_by_seller, totals_by_segment, flagged = materialize_all(
        by_seller=totals_by(ledger, "seller_id"),
        by_kind=totals_by(ledger, "month", "status", "payment_method"),
        flagged=discrepancies.flagged_sales(ledger),
    )
    views = {
        "kpi_overview": dashboard.kpi_overview(totals_by_seller),
        "monthly_trend": monthly.monthly_trend(totals_by_segment),
        "status_breakdown": dashboard.status_breakdown(totals_by_segment),
        "payment_method_breakdown": dashboard.payment_method_breakdown(
            totals_by_segment
        ),
        "category_gmv": categories.category_gmv(totals_by_seller, sellers),
        "tier_summary": dashboard.tier_summary(totals_by_seller, sellers),
        "tier_distribution": dashboard.tier_distribution(sellers),
        "detect_discrepancies": discrepancies.detect_discrepancies(flagged, sellers),
        "seller_reconciliation": seller_reconciliation(
            totals_by_seller, sellers, policy
        ),
    }
    return export_views(spark, views, export_dir)
