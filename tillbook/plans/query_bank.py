"""Run ad hoc SQL and the six standard queries against the ledger and sellers tables.

Queries can use the ledger as ``payout_ledger`` or ``transactions``, the sellers as ``sellers``, and
the function ``percent(part, whole)``, which rounds exactly and returns null if ``whole`` is 0.
"""

from collections.abc import Mapping
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.controls import compute_control_totals
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources import schemas
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.scratch import materialize_all
from tillbook.sources.tables import read_table, register_views

# Query name -> column summed for its control total. The order determines the statement numbers.
STANDARD_QUERIES = {
    "monthly_payout_summary": "total_commission",
    "top_sellers_by_gmv": "total_gmv",
    "discrepancy_review_queue": "abs_impact",
    "category_refund_rates": "total_gmv",
    "seller_risk_watchlist": "risk_score",
    "payout_growth_all_pairs": "prev_payout",
}

# The standard queries share these two materialized views, so a run scans the ledger only twice.
_SHARED_VIEWS = ("seller_months", "flagged_sales")


def load_statement(name: str) -> str:
    """Load a bundled SQL statement from ``statements/``."""
    return (
        files(__package__)
        .joinpath("statements", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def prepare_sql(ledger: DataFrame, sellers: DataFrame) -> None:
    """Register the temporary views and the ``percent`` function in the session."""
    register_views(ledger, sellers)
    ledger.sparkSession.sql(load_statement("create_percent"))


def run_sql(
    ledger: DataFrame,
    sellers: DataFrame,
    query: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query. Bind ``:name`` parameters via ``args`` instead of interpolating values."""
    prepare_sql(ledger, sellers)
    return ledger.sparkSession.sql(query, args=dict(args or {}))


def run_query_bank(
    spark: SparkSession,
    ledger_at: str,
    sellers_at: str,
    output_dir: str,
    *,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the standard queries, write the results and return row counts and control totals."""
    prepare_sql(
        read_table(spark, ledger_at, schemas.LEDGER),
        read_table(spark, sellers_at, schemas.SELLERS),
    )
    args = {
        "discrepancy_points": policy.discrepancy_points,
        "on_hold_points": policy.on_hold_points,
        "pending_points": policy.pending_points,
        "watchlist_points": policy.watchlist_points,
        "salts": int(spark.conf.get("spark.sql.shuffle.partitions")),
    }
    shared_views = {
        name: spark.sql(load_statement(name), args=args) for name in _SHARED_VIEWS
    }
    for name, view_df in zip(shared_views, materialize_all(**shared_views)):
        view_df.createOrReplaceTempView(name)
    results = {
        name: spark.sql(load_statement(name), args=args) for name in STANDARD_QUERIES
    }
    with OutputFolder(spark, output_dir).publishing() as draft:
        saved = draft.replace_all(results, fmt)
    numbered = enumerate(STANDARD_QUERIES.items(), start=1)
    control_inputs = {
        number: (saved[name], amount_col) for number, (name, amount_col) in numbered
    }
    return compute_control_totals("statement_no", control_inputs)
