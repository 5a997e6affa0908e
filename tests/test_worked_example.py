"""Settlement and report tests on ten synthetic sales with hand-calculated expected values."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.builders import collect_by_key, collect_values, raw_sale, sale, seller
from tillbook import DEFAULT_POLICY
from tillbook.operators import (
    alerts,
    categories,
    discrepancies,
    monthly,
    risk,
    settlement,
)
from tillbook.operators.sellers import reconcile, seller_reconciliation

SELLERS = [
    seller("S1", category="Books", tier="Platinum"),
    seller("S2", category="Toys", tier="Gold"),
    seller("S3", category="Home & Kitchen", tier="Silver"),
    seller("S4", category="Books", tier="Bronze"),
    seller("S5", category="Food", tier="Bronze"),
    seller("S6", category="Sports", tier="Silver"),
]
FIELDS = (
    "gmv",
    "shipping_fee",
    "refund_amount",
    "discrepancy_amount",
    "is_flagged",
    "is_pending",
)
SALES = [
    ("T01", "S1", "2024-10-01", "1000.00", 40, 0, 0, False, False),
    ("T02", "S1", "2024-10-31", "2000.00", 0, 0, "400.00", True, False),
    ("T03", "S1", "2024-11-01", "1000.00", 60, 0, "-400.01", True, True),
    ("T04", "S2", "2024-10-15", "1000.00", 0, "80.04", 0, False, True),
    ("T05", "S3", "2024-11-15", "1000.00", 80, "80.10", 0, True, False),
    ("T06", "S4", "2024-11-30", "100.00", 100, 0, "-450.00", True, False),
    ("T07", "S4", "2024-12-01", "100.00", 40, "45.00", 0, False, False),
    ("T08", "S4", "2024-12-31", "7.50", 0, 0, 0, False, False),
    ("T09", "S5", "2024-12-10", "0.00", 40, 0, 0, False, False),
    ("T10", "S99", "2024-12-20", "200.00", 0, 0, "25.00", True, False),
]


@pytest.fixture
def sellers(tables):
    return tables.sellers(*SELLERS)


@pytest.fixture
def feed(tables):
    return tables.feed(
        *(raw_sale(*row[:3], **dict(zip(FIELDS, row[3:]))) for row in SALES)
    )


@pytest.fixture
def ledger(feed, sellers):
    return settlement.settle_ledger(feed, sellers)


def test_settlement(ledger):
    assert collect_by_key(
        ledger, "transaction_id", "commission_amount", "net_payout", "status"
    ) == {
        "T01": ("80.00", "880.00", "Processed"),
        "T02": ("160.00", "2240.00", "Discrepancy"),
        "T03": ("80.00", "459.99", "Discrepancy"),
        "T04": ("100.00", "819.96", "Pending"),
        "T05": ("120.00", "719.90", "Discrepancy"),
        "T06": ("15.00", "-465.00", "On Hold"),
        "T07": ("15.00", "0.00", "Processed"),
        "T08": ("1.12", "6.38", "Processed"),
        "T09": ("0.00", "-40.00", "On Hold"),
        "T10": ("30.00", "195.00", "Discrepancy"),
    }


def test_control_totals_count_flagged_sales_on_hold(feed, sellers):
    totals = settlement.control_totals(settlement.settle(feed, sellers), sellers)
    assert collect_values(totals) == [(10, 6, 5, "50.00", "6407.50", "4816.23")]


def test_monthly_summary_includes_unregistered_sellers(ledger):
    assert collect_values(monthly.monthly_payout_summary(ledger)) == [
        (
            "2024-10",
            2,
            3,
            "4000.00",
            "340.00",
            "80.04",
            "3939.96",
            "98.50",
            1,
            "400.00",
        ),
        ("2024-11", 3, 3, "2100.00", "215.00", "80.10", "714.89", "34.04", 2, "400.01"),
        ("2024-12", 3, 4, "307.50", "46.12", "45.00", "161.38", "52.48", 1, "25.00"),
    ]


def test_payout_growth_all_pairs_and_month_over_month(ledger):
    pairs = collect_values(monthly.payout_growth_all_pairs(ledger))
    assert pairs == [
        ("2024-10", "3939.96", None, None),
        ("2024-11", "714.89", "3939.96", "-81.86"),
        ("2024-12", "161.38", "3939.96", "-95.90"),
        ("2024-12", "161.38", "714.89", "-77.43"),
    ]
    assert collect_values(monthly.payout_growth_mom(ledger)) == [
        pairs[0],
        pairs[1],
        pairs[3],
    ]


def test_risk_score_uses_rounded_refund_rate(ledger, sellers):
    columns = (
        "seller_id",
        "total_payout",
        "refund_rate_pct",
        "risk_score",
        "risk_tier",
    )
    assert collect_values(seller_reconciliation(ledger, sellers), *columns) == [
        ("S1", "3579.99", "0.00", 6, "Medium"),
        ("S2", "819.96", "8.00", 1, "Low"),
        ("S3", "719.90", "8.01", 8, "Medium"),
        ("S4", "-458.62", "21.69", 7, "Medium"),
        ("S5", "-40.00", None, 2, "Low"),
    ]


def test_empty_risk_tiers_are_listed(ledger, sellers):
    tiers = risk.risk_tier_breakdown(reconcile(ledger, sellers))
    assert collect_values(tiers) == [
        ("Medium", 3),
        ("Low", 2),
        ("High", 0),
        ("Critical", 0),
    ]


@pytest.mark.parametrize(
    ("threshold", "expected"), [(0, ["T03", "T02"]), (400, ["T03"]), (400.01, [])]
)
def test_discrepancy_threshold_is_exclusive(ledger, sellers, threshold, expected):
    discrepancies_df = discrepancies.detect_discrepancies(ledger, sellers, threshold)
    assert collect_values(discrepancies_df, "transaction_id") == expected


def test_review_queue_includes_zero_amount_discrepancies(ledger, sellers):
    assert collect_values(
        discrepancies.select_review_summary(ledger, sellers), "transaction_id", "type"
    ) == [
        ("T03", "Underpayment"),
        ("T02", "Overpayment"),
        ("T05", "Underpayment"),
    ]


def test_amount_at_risk_sums_absolute_discrepancies(ledger, sellers):
    discrepancies_df = discrepancies.discrepancies(ledger, sellers)
    assert collect_values(discrepancies.amount_at_risk(discrepancies_df)) == [
        (2, "800.01")
    ]


def test_average_commission_is_not_weighted_by_gmv(ledger, sellers):
    performance = categories.category_performance(ledger, sellers)
    assert (
        collect_by_key(performance, "category", "avg_commission_pct")["Books"]
        == "11.50"
    )


def test_ledger_alerts_match_report_alerts(ledger, sellers):
    expected = [
        (
            "HIGH",
            "Large Discrepancy",
            "1 transactions with discrepancy > ₹400",
            "Immediate review required",
        ),
        (
            "MEDIUM",
            "High Refund Rate",
            "2 sellers with refund rate > 8%",
            "Review return policies",
        ),
    ]
    discrepancies_df = discrepancies.discrepancies(ledger, sellers)
    reconciled = reconcile(ledger, sellers)
    assert collect_values(alerts.generate_alerts(ledger, sellers)) == expected
    assert (
        collect_values(alerts.generate_report_alerts(discrepancies_df, reconciled))
        == expected
    )


def test_alerts_use_policy_thresholds(ledger, sellers):
    strict_policy = replace(
        DEFAULT_POLICY, large_discrepancy=Decimal(50), risk_tier_tops=(1, 2, 6)
    )
    assert collect_values(
        alerts.generate_alerts(ledger, sellers, strict_policy), "message"
    ) == [
        "2 transactions with discrepancy > ₹50",
        "2 sellers flagged as Critical risk",
        "2 sellers with refund rate > 8%",
    ]


def test_clean_ledger_returns_empty_alerts_with_expected_columns(tables, sellers):
    alerts_df = alerts.generate_alerts(tables.ledger(sale("T1", "S1")), sellers)
    assert alerts_df.columns == ["severity", "type", "message", "action"]
    assert alerts_df.isEmpty()


def test_watchlist_requires_risk_score_above_ten(tables, sellers):
    ten_point_statuses = ["Discrepancy", "Discrepancy", "On Hold", "On Hold"]
    statuses = [("S1", s) for s in ten_point_statuses] + [
        ("S2", s) for s in [*ten_point_statuses, "Pending"]
    ]
    ledger = tables.ledger(
        *(
            sale(f"T{n}", seller_id, status=s)
            for n, (seller_id, s) in enumerate(statuses)
        )
    )
    assert collect_values(
        risk.build_watchlist(ledger, sellers), "seller_id", "risk_score"
    ) == [("S2", 11)]
