"""Check each query's rows and types against hand-computed results for a six-sale dataset."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    arrow_table,
    collect_multiset,
    collect_values,
    payment,
    raw_sale,
    sale,
    seller,
)
from tillbook.queries import catalog
from tillbook.sources import schemas


def amounts(gmv, commission, refund, discrepancy, payout, **extra_fields):
    columns = (
        "gmv",
        "commission_amount",
        "refund_amount",
        "discrepancy_amount",
        "net_payout",
    )
    return dict(
        zip(columns, (gmv, commission, refund, discrepancy, payout)), **extra_fields
    )


TABLES = {
    "sellers": [
        seller("A", onboarding_date="2023-02-01"),
        seller("B", onboarding_date="2023-03-31"),
        seller("C", tier="gold", category=None, region="South"),
        seller("I", tier="Silver", category="Toys", onboarding_date="2023-01-01"),
    ],
    "payout_ledger": [
        sale("TXN1", "A", "2024-09-30"),
        sale("TXN2", "A", "2024-09-30"),
        sale("TXN3", "A", "2024-11-01", status="Discrepancy", payment_method="NEFT")
        | amounts(400, 40, 50, 30, 300, shipping_fee=40),
        sale("TXN4", "B", "2024-11-01", status="Pending")
        | amounts(600, 61, None, 0, 539),
        sale("TXN5", "C", "2024-09-01", status="On Hold", payment_method=None)
        | amounts(200, 30, 200, -10, -40, commission_rate="0.15"),
        sale("TXN6", "X", "2024-10-31", status="Discrepancy", month="2024-11")
        | amounts(100, 15, 0, -5, 80, commission_rate="0.15"),
    ],
    "bank_payments": [
        *[payment(1, "TXN1", 45, "2024-10-02")] * 2,
        payment(2, "TXN1", 45, "2024-10-04"),
        payment(3, "TXN3", 300, "2024-11-03", outcome="Failed"),
        payment(4, "TXN3", 300, "2024-11-04", outcome="Failed", retry_of=3),
        payment(5, "TXN3", 300, "2024-11-06", retry_of=4),
        payment(6, "TXN4", 500, "2024-11-11", seller_id="B"),
        payment(7, None, 90, "2024-10-05"),
        payment(8, None, 80, "2024-11-02", seller_id="X", narration="re txn6"),
        payment(9, None, 7, "2024-11-20", seller_id="B"),
    ],
    "raw_transactions": [
        *[raw_sale("F1")] * 2,
        raw_sale("F1", revision=2, sent_at="2025-01-18", refund_amount=101),
        raw_sale("F2", None, gmv=None, payment_method="upi", is_flagged=True),
        raw_sale("F3", day="2025-01-11", sent_at="2025-01-18 23:59"),
    ],
    "rate_cards": [{"card_name": "steep", "tier": "Gold", "commission_rate": "0.9"}],
}


class ExpectedResult(NamedTuple):
    """``money`` is decimal(18,2) and ``total`` decimal(28,2). A dash stands for null."""

    columns: str
    rows: str
    in_order: bool = False
    where: str = "true"


EXPECTED_RESULTS = {
    "derive_discrepancy": ExpectedResult(
        """transaction_id string, expected_payout total, paid_amount total,
        discrepancy_amount total, is_flagged boolean""",
        """TXN1,  90.00,  90.00,   0.00, False
           TXN3, 270.00, 300.00,  30.00, True
           TXN4, 539.00, 500.00, -39.00, True""",
    ),
    "top_sellers_by_gmv": ExpectedResult(
        """seller_id string, seller_name string, tier string, category string, txns long,
        total_gmv total, net_payout total, disc_count long, refund_rate_pct total""",
        """A, Shop A, Gold, Books, 3, 600.00, 480.00, 1,   8.33
           B, Shop B, Gold, Books, 1, 600.00, 539.00, 0,      -
           C, Shop C, gold,     -, 1, 200.00, -40.00, 0, 100.00""",
        in_order=True,
    ),
    "category_refund_rates": ExpectedResult(
        """category string, seller_count long, total_gmv total, refund_rate_pct total,
        discrepancy_count long, avg_commission_pct total""",
        """Books, 2, 1200.00,   4.17, 1, 10.00
           -,     1,  200.00, 100.00, 0, 15.00""",
        in_order=True,
    ),
    "kpi_overview": ExpectedResult(
        """transactions long, active_sellers long, first_date date, last_date date, total_gmv total,
        total_net_payout total, discrepancy_count long, discrepancy_value total""",
        "6, 4, 2024-09-01, 2024-11-01, 1500.00, 1059.00, 2, 35.00",
    ),
    "status_breakdown": ExpectedResult(
        "status string, transactions long, share_pct total",
        """Processed,   2, 33.33
           Discrepancy, 2, 33.33
           Pending,     1, 16.67
           On Hold,     1, 16.67""",
    ),
    "category_gmv": ExpectedResult(
        "category string, total_gmv total, share_pct total",
        """Books, 1200.00, 85.71
           -,      200.00, 14.29""",
    ),
    "monthly_trend": ExpectedResult(
        """month string, total_gmv total, total_net_payout total, total_refunds total,
        refund_rate_pct total""",
        """2024-09,  400.00, 140.00, 200.00, 50.00
           2024-11, 1100.00, 919.00,  50.00,  4.55""",
        in_order=True,
    ),
    "monthly_refund_rate": ExpectedResult(
        "month string, total_gmv total, total_refunds total, refund_rate_pct total",
        """2024-09,  400.00, 200.00, 50.00
           2024-11, 1100.00,  50.00,  4.55""",
        in_order=True,
    ),
    "payment_method_breakdown": ExpectedResult(
        "payment_method string, transactions long, total_net_payout total, share_pct total",
        """UPI,  4, 799.00, 66.67
           NEFT, 1, 300.00, 16.67
           -,    1, -40.00, 16.67""",
    ),
    "sellers_by_tier": ExpectedResult(
        """seller_id string, seller_name string, tier string, category string, region string,
        total_txns long, total_gmv total, total_payout total, risk_score long""",
        """A, Shop A, Gold, Books, North, 3, 600.00, 480.00, 8
           B, Shop B, Gold, Books, North, 1, 600.00, 539.00, 1""",
        in_order=True,
    ),
    "tier_summary": ExpectedResult(
        """tier string, active_sellers long, transactions long, total_gmv total,
        total_commission total, avg_commission_pct total""",
        """Gold, 2, 4, 1200.00, 121.00, 10.00
           gold, 1, 1,  200.00,  30.00, 15.00""",
    ),
    "tier_distribution": ExpectedResult(
        "tier string, sellers long, share_pct total",
        """Gold,   2, 50.00
           gold,   1, 25.00
           Silver, 1, 25.00""",
    ),
    "payout_cube": ExpectedResult(
        """rolled_up int, month string, tier string, category string, region string,
        transactions long, active_sellers long, total_gmv total, total_commission total,
        total_net_payout total, discrepancy_count long""",
        """15,       -, -,     -, -, 5, 3, 1400.00, 151.00,  979.00, 1
           13,       -, -, Books, -, 4, 2, 1200.00, 121.00, 1019.00, 1
           13,       -, -,     -, -, 1, 1,  200.00,  30.00,  -40.00, 0
            7, 2024-09, -,     -, -, 3, 2,  400.00,  50.00,  140.00, 0
            7, 2024-11, -,     -, -, 2, 2, 1000.00, 101.00,  839.00, 1""",
        where="rolled_up IN (7, 13, 15)",
    ),
    "discrepancy_hotspots": ExpectedResult(
        """category string, tier string, region string, payment_method string, transactions long,
        discrepancies long, lift double""",
        """Books,    -, -,    -, 4, 1, 1.25
           -,     Gold, -,    -, 4, 1, 1.25
           Books, Gold, -,    -, 4, 1, 1.25
           -,        -, -, NEFT, 1, 1, 5.0
           Books,    -, -, NEFT, 1, 1, 5.0
           -,     Gold, -, NEFT, 1, 1, 5.0
           Books, Gold, -, NEFT, 1, 1, 5.0""",
        where="region IS NULL",
    ),
    "raw_feed_quality": ExpectedResult(
        """sent_date date, delivered long, copies long, superseded long, unsettleable long,
        unknown_seller long, bad_amount long, bad_method long, flag_mismatch long, late long""",
        """2025-01-11, 3, 1, 1, 1, 1, 0, 1, 1, 0
           2025-01-18, 2, 0, 0, 0, 0, 1, 0, 0, 1""",
    ),
    "ledger_rule_audit": ExpectedResult(
        "transaction_id string, rule_name string, seller_id string, difference total",
        """TXN4, commission, B, 1.00
           TXN6, month,      X, -""",
    ),
    "report_tie_out": ExpectedResult(
        """month string, ledger_payout total, known_payout total, unknown_payout total,
        unknown_sales long, error_total total, error_reported total, error_unknown_seller total,
        error_on_hold total, error_other_status total""",
        """2024-09, 140.00, 140.00,  0.00, 0, 10.00,  0.00, 0.00, 10.00, 0.00
           2024-11, 919.00, 839.00, 80.00, 1, 35.00, 30.00, 5.00,  0.00, 0.00""",
    ),
    "double_booked_sales": ExpectedResult(
        """transaction_id string, original_id string, seller_id string, transaction_date date,
        gmv money, net_payout money, group_size long""",
        "TXN2, TXN1, A, 2024-09-30, 100.00, 90.00, 2",
    ),
    "payment_delay_percentiles": ExpectedResult(
        """tier string, payment_method string, paid_sales long, p50_days int, p90_days int,
        p99_days int, max_days int""",
        """Gold, UPI,  2, 2, 10, 10, 10
           Gold, NEFT, 1, 5,  5,  5,  5""",
    ),
    "unreferenced_payment_match": ExpectedResult(
        "payment_id long, match_kind string, candidates long, transaction_id string",
        """7, amount,    1, TXN2
           8, narration, 1, TXN6
           9, none,      0, -""",
    ),
    "payment_retry_chains": ExpectedResult(
        """root_payment_id long, seller_id string, attempts long, depth int, first_at timestamp_ntz,
        last_at timestamp_ntz, paid_attempts long, paid_amount total""",
        "3, A, 3, 2, 2024-11-03 00:00:00, 2024-11-06 00:00:00, 1, 300.00",
    ),
    "unpaid_payout_ageing": ExpectedResult(
        """seller_id string, open_sales long, oldest_days int, open_0_30 total, open_31_60 total,
        open_61_90 total, open_over_90 total, open_total total""",
        """A, 1, 92, 0.00,  0.00,  0.00, 90.00, 90.00
           B, 1, 60, 0.00, 39.00,  0.00,  0.00, 39.00
           X, 1, 61, 0.00,  0.00, 80.00,  0.00, 80.00""",
    ),
    "seller_monthly_statement": ExpectedResult(
        """seller_id string, month string, transactions long, total_gmv total,
        total_commission total, opening_balance total, earned total, paid total,
        closing_balance total""",
        """A, 2024-09, 2, 200.00, 20.00,   0.00, 180.00,   0.00, 180.00
           A, 2024-10, 0,   0.00,  0.00, 180.00,   0.00, 180.00,   0.00
           A, 2024-11, 1, 400.00, 40.00,   0.00, 300.00, 300.00,   0.00
           B, 2024-11, 1, 600.00, 61.00,   0.00, 539.00, 507.00,  32.00
           C, 2024-09, 1, 200.00, 30.00,   0.00, -40.00,   0.00, -40.00
           X, 2024-11, 1, 100.00, 15.00,   0.00,  80.00,  80.00,   0.00""",
    ),
    "risk_tier_migration": ExpectedResult(
        "to_quarter string, from_tier string, to_tier string, sellers long",
        """2024-Q4, Low,      Medium,   1
           2024-Q4, Inactive, Low,      1
           2024-Q4, Medium,   Inactive, 1""",
    ),
    "seller_risk_peer_rank": ExpectedResult(
        """seller_id string, category string, tier string, total_txns long, risk_points long,
        points_per_100 total, peers long, peer_points_per_100 total, peer_rank long""",
        """A, Books, Gold, 3, 3, 100.00, 2, 100.00, 1
           B, Books, Gold, 1, 1, 100.00, 2, 100.00, 1
           C,     -, gold, 1, 2, 200.00, 1, 200.00, 1""",
    ),
    "seller_payout_growth": ExpectedResult(
        """seller_id string, month string, total_payout total, prev_month string, prev_payout total,
        growth_pct total""",
        """A, 2024-09, 180.00,       -,      -,     -
           A, 2024-11, 300.00, 2024-09, 180.00, 66.67
           B, 2024-11, 539.00,       -,      -,     -
           C, 2024-09, -40.00,       -,      -,     -
           X, 2024-11,  80.00,       -,      -,     -""",
    ),
    "top_sellers_per_category": ExpectedResult(
        """month string, category string, gmv_rank int, seller_id string, seller_name string,
        total_gmv total, disc_count long, share_pct total""",
        """2024-09, Books, 1, A, Shop A, 200.00, 0, 100.00
           2024-09,     -, 1, C, Shop C, 200.00, 0, 100.00
           2024-11, Books, 1, B, Shop B, 600.00, 0,  60.00
           2024-11, Books, 2, A, Shop A, 400.00, 1,  40.00""",
    ),
    "gmv_concentration": ExpectedResult(
        """seller_id string, gmv_rank long, total_gmv total, cumulative_gmv total,
        cumulative_pct total""",
        """A, 1, 600.00,  600.00,  42.86
           B, 2, 600.00, 1200.00,  85.71
           C, 3, 200.00, 1400.00, 100.00""",
    ),
    "onboarding_cohorts": ExpectedResult(
        """cohort string, month string, cohort_sellers long, active_sellers long, active_pct total,
        transactions long, total_gmv total, discrepancy_pct total""",
        """2023-Q1, 2024-09, 3, 1,  33.33, 2,  200.00,  0.00
           2023-Q1, 2024-11, 3, 2,  66.67, 2, 1000.00, 50.00
           -,       2024-09, 1, 1, 100.00, 1,  200.00,  0.00""",
    ),
    "dormant_sellers": ExpectedResult(
        """seller_id string, seller_name string, tier string, last_sale_date date, idle_days int,
        total_txns long, held_amount total""",
        """C, Shop C, gold,   2024-09-01, 121, 1, -40.00
           I, Shop I, Silver,          -,   -, 0,   0.00""",
    ),
    "rate_card_repricing": ExpectedResult(
        """card_name string, tier string, transactions long, booked_commission total,
        new_commission total, commission_change total, newly_held long""",
        """steep, Gold, 4, 121.00, 1080.00, 959.00, 1
           steep, gold, 1,  30.00,   30.00,   0.00, 0
           steep,    -, 1,  15.00,   15.00,   0.00, 0""",
    ),
    "table_csv_export": ExpectedResult(
        """table_name string, column_name string, row_count long, blank_count long,
        checksum decimal(32,4)""",
        """payout_ledger, gmv,             6, 0,  1500.0000
           payout_ledger, refund_amount,   6, 1,   250.0000
           sellers,       category,        4, 1,    14.0000
           sellers,       onboarding_date, 4, 1, 58194.0000""",
        where="column_name IN ('gmv', 'refund_amount', 'category', 'onboarding_date')",
    ),
}


def write_input_tables(directory, **overrides) -> str:
    for table, rows in (TABLES | overrides).items():
        pq.write_table(
            arrow_table(schemas.SCHEMAS_BY_TABLE[table], rows),
            directory / f"{table}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("by-hand"))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        result_df = catalog()[name](spark, data_dir).filter(
            EXPECTED_RESULTS[name].where
        )
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows_and_types(results, name):
    expected, (dtypes, rows) = EXPECTED_RESULTS[name], results[name].result()
    ddl = f"{expected.columns},".replace(" total,", " decimal(28,2),")
    schema = StructType.fromDDL(ddl.replace(" money,", " decimal(18,2),").rstrip(","))
    assert dtypes == [(field.name, field.dataType.simpleString()) for field in schema]

    actual_rows = [
        ["-" if value is None else str(value) for value in row] for row in rows
    ]
    expected_rows = [
        [value.strip() for value in line.split(",")]
        for line in expected.rows.splitlines()
    ]
    assert (
        actual_rows == expected_rows
        if expected.in_order
        else sorted(actual_rows) == sorted(expected_rows)
    )


def test_audit_reports_multiple_violations_for_one_sale(spark, tmp_path):
    invalid_sale = sale(
        "T", commission_rate="0.12", commission_amount=12, net_payout=-1
    )
    violations_df = catalog()["ledger_rule_audit"](
        spark, write_input_tables(tmp_path, payout_ledger=[invalid_sale])
    )
    assert dict(collect_values(violations_df, "rule_name", "difference")) == {
        "rate": None,
        "net_payout": "-89.00",
        "status": None,
    }


def test_instalments_do_not_affect_discrepancies(spark, data_dir, tmp_path):
    consolidated_payments = [payment(1, "TXN1", 90), *TABLES["bank_payments"][3:]]
    query = catalog()["derive_discrepancy"]
    assert collect_multiset(
        query(spark, write_input_tables(tmp_path, bank_payments=consolidated_payments))
    ) == collect_multiset(query(spark, data_dir))


def test_duplicating_all_sales_preserves_ratios_and_ranks(spark, data_dir, tmp_path):
    doubled_sales = [
        row | {"transaction_id": str(n)}
        for n, row in enumerate(TABLES["payout_ledger"] * 2)
    ]
    baseline_rows, doubled_rows = (
        collect_multiset(
            catalog()["seller_risk_peer_rank"](spark, input_dir).drop(
                "total_txns", "risk_points"
            )
        )
        for input_dir in (
            data_dir,
            write_input_tables(tmp_path, payout_ledger=doubled_sales),
        )
    )
    assert baseline_rows == doubled_rows


def test_breakdowns_sum_to_totals(spark, awkward_dir):
    def collect_rows(name):
        return catalog()[name](spark, awkward_dir).collect()

    def count_rows(table):
        return pq.read_metadata(f"{awkward_dir}/{table}.parquet").num_rows

    assert sum(
        row.transactions for row in collect_rows("status_breakdown")
    ) == count_rows("payout_ledger")
    assert sum(row.sellers for row in collect_rows("tier_distribution")) == count_rows(
        "sellers"
    )
    assert (
        max(
            collect_rows("gmv_concentration"), key=lambda row: row.gmv_rank
        ).cumulative_pct
        == 100
    )
    counts_by_grouping_id = Counter()
    for row in collect_rows("payout_cube"):
        counts_by_grouping_id[row.rolled_up] += row.transactions
    assert (
        len(counts_by_grouping_id) == 16
        and len(set(counts_by_grouping_id.values())) == 1
    )
    for row in collect_rows("report_tie_out"):
        assert row.known_payout + row.unknown_payout == row.ledger_payout
        assert sum(row[-4:]) == row.error_total
