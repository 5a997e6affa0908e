"""Tests for report arguments that the catalog queries do not cover."""

from decimal import Decimal

import pytest

from tests.builders import collect_by_key, collect_values, sale, seller
from tillbook.operators import audit, discrepancies, monthly, risk
from tillbook.operators.sellers import reconcile, seller_page, search_sellers


@pytest.fixture
def sellers(tables):
    names = {"A": "Élan 100%", "B": None, "C": "Birch", "D": "Birch", "E": "1000 Elms"}
    return tables.sellers(
        *(seller(seller_id, seller_name=name) for seller_id, name in names.items())
    )


@pytest.fixture
def ledger(tables):
    amounts = {"A": 10, "B": -10, "C": 80, "D": 0, "E": None}
    return tables.ledger(
        *(
            sale(key, key, status="Discrepancy", discrepancy_amount=amount)
            for key, amount in amounts.items()
        )
    )


@pytest.mark.parametrize(("descending", "order"), [(False, "ECDAB"), (True, "ACDEB")])
def test_pagination_returns_each_seller_once(ledger, sellers, descending, order):
    reconciled = reconcile(ledger, sellers)
    pages = [
        seller_page(reconciled, "seller_name", descending, n, page_size=3)
        for n in (1, 2, 3)
    ]
    rows = [
        row for page in pages for row in collect_values(page, "row_no", "seller_id")
    ]
    assert rows == list(enumerate(order, start=1))


def test_search_is_case_insensitive_and_treats_wildcards_literally(ledger, sellers):
    matches = search_sellers(reconcile(ledger, sellers), ["éLAN", "100%", "b", "."])
    assert sorted(collect_values(matches, "search_text", "seller_id")) == [
        ("100%", "A"),
        ("b", "B"),
        ("b", "C"),
        ("b", "D"),
        ("éLAN", "A"),
    ]


def test_type_filter_returns_only_overpayments(ledger, sellers):
    overpayments = discrepancies.discrepancies_by_type(ledger, sellers, "Overpayment")
    assert collect_values(overpayments, "transaction_id") == ["C", "A"]


def test_sweep_coverage_is_relative_to_total_without_zero_threshold(ledger, sellers):
    sweep = discrepancies.sweep_thresholds(ledger, sellers, [80, 10])
    assert collect_values(sweep, "threshold", "discrepancy_count", "covered_pct") == [
        (10, 1, "80.00"),
        (80, 0, "0.00"),
    ]


def test_rolling_risk_excludes_incidents_outside_window(tables, sellers):
    clean_sales = [sale("T2", day="2024-10-02"), sale("T3", day="2024-10-03")]
    ledger = tables.ledger(sale("T1", status="Discrepancy"), *clean_sales)
    rolling_risk = risk.compute_rolling_risk(ledger, sellers, days=2).orderBy(
        "transaction_date"
    )
    assert collect_values(rolling_risk, "risk_score") == [3, 3, 0]


def test_monetary_unit_sample_includes_payout_upper_bound(tables):
    payouts = {
        "T1": "0.05",
        "T2": "0.09",
        "T3": "0.01",
        "T4": -9,
        "T5": 10**15,
        "T6": "0.09",
    }
    ledger = tables.ledger(
        *(sale(txn_id, net_payout=payout) for txn_id, payout in payouts.items())
    )
    sample = audit.monetary_unit_sample(
        ledger, interval=Decimal("0.10"), start=Decimal("0.05")
    )
    assert collect_by_key(sample, "transaction_id", "hits") == {
        "T1": 1,
        "T3": 1,
        "T5": 10**16,
    }


def test_payout_bridge_reconciles_consecutive_months(tables):
    payouts = [
        ("A", 1, 100),
        ("A", 2, 130),
        ("A", 3, 10),
        ("B", 1, 50),
        ("B", 3, 7),
        ("C", 2, 5),
    ]
    sales = [
        sale(f"{seller_id}{m}", seller_id, f"2024-0{m}-15", net_payout=p)
        for seller_id, m, p in payouts
    ]
    assert collect_values(monthly.payout_bridge(tables.ledger(*sales))) == [
        ("2024-01", "0.00", "150.00", "0.00", "0.00", "0.00", "0.00", "150.00"),
        ("2024-02", "150.00", "5.00", "0.00", "30.00", "0.00", "-50.00", "135.00"),
        ("2024-03", "135.00", "0.00", "7.00", "0.00", "-120.00", "-5.00", "17.00"),
    ]


def test_invalid_arguments_raise_value_error(ledger, sellers):
    reconciled = reconcile(ledger, sellers)
    for invalid_call in (
        lambda: seller_page(reconciled, sort_by="colour"),
        lambda: seller_page(reconciled, page=0),
        lambda: discrepancies.discrepancies_by_type(ledger, sellers, "overpayment"),
        lambda: discrepancies.sweep_thresholds(ledger, sellers, [-1]),
        lambda: risk.compute_rolling_risk(ledger, sellers, days=0),
        lambda: audit.monetary_unit_sample(ledger, start=Decimal(0)),
    ):
        with pytest.raises(ValueError):
            invalid_call()
