"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.builders import sale
from tillbook.operators.settlement import get_latest_revisions
from tillbook.plans.ledger_merge import store_ledger
from tillbook.queries import catalog
from tillbook.sources import schemas
from tillbook.sources.tables import DataFolder, read_table


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function giving the plan of a DataFrame or named query, root operator first."""

    def explain(query, mode="simple"):
        df = catalog()[query](spark, awkward_dir) if isinstance(query, str) else query
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_ledger_scans(formatted_plan):
    return [node for node in formatted_plan.split("\n\n") if "payout_ledger" in node]


@pytest.mark.parametrize(
    "query",
    [
        "monthly_payout_summary",
        "payout_growth_all_pairs",
        "category_gmv",
        "generate_alerts",
        "payout_cube",
        "discrepancy_hotspots",
        "discrepancy_threshold_sweep",
        "rate_card_repricing",
        "ledger_rule_audit",
        "approx_active_sellers",
    ],
)
def test_ledger_is_scanned_once(plan_of, query):
    assert len(find_ledger_scans(plan_of(query, "formatted"))) == 1


def test_report_prunes_unused_columns(plan_of):
    (scan,) = find_ledger_scans(plan_of("seller_risk_watchlist", "formatted"))
    assert "ReadSchema: struct<seller_id:string,status:string>" in scan


def test_discrepancy_filters_are_pushed_down(plan_of):
    (scan,) = find_ledger_scans(plan_of("detect_discrepancies", "formatted"))
    assert "EqualTo(status,Discrepancy)" in scan
    assert (
        "Or(GreaterThan(discrepancy_amount,0.00),LessThan(discrepancy_amount,0.00))"
        in scan
    )


@pytest.mark.parametrize(
    "query", ["seller_reconciliation", "category_performance", "payout_cube"]
)
def test_sales_are_aggregated_before_joining_large_sellers_table(
    plan_of, as_if_large, query
):
    plan = plan_of(query)
    assert re.search(r"SortMergeJoin.*HashAggregate\(keys=\[seller_id", plan, re.DOTALL)
    assert "Broadcast" not in plan


def test_row_level_join_to_large_sellers_table_is_salted(plan_of, as_if_large):
    plan = plan_of("settle_ledger")
    assert re.search(r"hashpartitioning\(seller_id#\d+, _salt", plan)
    assert "Broadcast" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    revisions = get_latest_revisions(DataFolder(spark, awkward_dir).feed)
    for plan in map(plan_of, (revisions, "top_sellers_per_category")):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
        )


@pytest.mark.parametrize("query", ["top_sellers_by_gmv", "seller_page"])
def test_top_n_seller_queries_avoid_global_sort(plan_of, query):
    assert "TakeOrderedAndProject" in plan_of(query)


def test_month_filter_prunes_ledger_partitions(spark, tables, plan_of, out):
    store_ledger(spark, tables.store(schemas.LEDGER, [sale("T1")]), out)
    quarter = read_table(spark, f"{out}/payout_ledger", schemas.LEDGER).filter(
        "month >= '2024-10'"
    )
    assert re.search(
        r"PartitionFilters: \[.*month.*2024-10", plan_of(quarter, "formatted")
    )
