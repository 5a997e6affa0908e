"""Tests for reconciling the ledger with bank payments, using hand-computed expected results."""

from datetime import date

from tests.builders import (
    collect_multiset,
    collect_by_key,
    collect_values,
    payment,
    sale,
    seller,
)
from tillbook.operators import balances, bank, networks, unreferenced


def test_detects_each_payment_exception_type(tables):
    sales = [sale(name) for name in ("FINE", "ELSEWHERE", "UNPAID", "OVER", "UNDER")]
    ledger = tables.ledger(
        *sales, sale("HELD", status="On Hold"), sale("WAITS", status="Pending")
    )
    payments = tables.payments(
        payment(1, "FINE", 45),
        payment(1, "FINE", 45),
        payment(2, "FINE", 45, seller_id=None),
        payment(3, "ELSEWHERE", seller_id="B"),
        payment(4, "UNPAID", outcome="Failed"),
        payment(5, "OVER", "90.01"),
        payment(6, "UNDER"),
        payment(7, "UNDER", -90),
        payment(8, "HELD"),
        payment(9, "STRAY"),
    )
    exceptions_df = bank.find_payment_exceptions(ledger, payments)
    assert collect_by_key(
        exceptions_df, "transaction_id", "exception_type", "difference"
    ) == {
        "ELSEWHERE": ("wrong_seller", "0.00"),
        "UNPAID": ("unpaid", "-90.00"),
        "OVER": ("overpaid", "0.01"),
        "UNDER": ("underpaid", "-90.00"),
        "HELD": ("not_due", "90.00"),
        "STRAY": ("unknown_sale", "90.00"),
    }


def test_duplicate_window_is_measured_from_previous_payment(tables):
    timestamps = [
        "2024-10-01",
        "2024-10-03",
        "2024-10-05 00:00:00.000001",
        "2024-10-06",
    ]
    rows = [
        payment(payment_id, "T1", at=timestamp)
        for payment_id, timestamp in enumerate(timestamps)
    ]
    duplicates_df = bank.find_duplicate_payments(tables.payments(*rows, rows[0]))
    assert collect_by_key(duplicates_df, "payment_id", "previous_payment_id") == {
        1: 0,
        3: 2,
    }


def test_allocates_unreferenced_payments_to_oldest_sale_first(tables):
    ledger = tables.ledger(
        sale("NEW", day="2024-12-01", net_payout=50),
        sale("OLD", net_payout=100),
        sale("PAID"),
    )
    payments = tables.payments(
        payment(1, None, 60),
        payment(2, None, 40),
        payment(3, None, 80),
        payment(4, None, 7, seller_id=None),
        payment(5, "PAID"),
    )
    allocations_df = unreferenced.allocate_oldest_first(ledger, payments)
    expected = [
        (1, "OLD", "A", "60.00"),
        (2, "OLD", "A", "40.00"),
        (3, "NEW", "A", "50.00"),
        (3, None, "A", "30.00"),
        (4, None, None, "7.00"),
    ]
    assert collect_multiset(allocations_df) == dict.fromkeys(expected, 1)


def test_negative_payout_is_netted_against_later_days_only(tables):
    payouts = enumerate([100, -150, 60, 140], start=1)
    ledger = tables.ledger(
        *(sale(f"T{d}", day=f"2024-10-0{d}", net_payout=p) for d, p in payouts)
    )
    daily_df = balances.carry_forward_negative_payouts(ledger).orderBy(
        "transaction_date"
    )
    assert collect_values(daily_df, "payable", "debt_out") == [
        ("100.00", "0.00"),
        ("0.00", "150.00"),
        ("0.00", "90.00"),
        ("50.00", "0.00"),
    ]


def test_payout_instructions_net_holds_and_use_last_paid_account(tables):
    ledger = tables.ledger(
        sale("T1", net_payout=500),
        sale("T2", net_payout=-40, status="On Hold"),
        sale("T3", status="Pending"),
        sale("T4", "B"),
        sale("T5", "STRANGER"),
    )
    payments = tables.payments(
        payment(1, "T1", 100, account_ref="first"),
        payment(2, "T1", 60, "2024-10-06", account_ref="second"),
        payment(3, "T1", 300, "2024-10-07", account_ref="closed", outcome="Failed"),
        payment(4, None, 25, seller_id="C", account_ref="third"),
    )
    sellers = tables.sellers(*map(seller, "ABC"))
    instructions_df = balances.build_payout_instructions(
        ledger, payments, sellers, date(2024, 12, 31)
    )
    assert collect_by_key(
        instructions_df, "seller_id", "balance", "action", "account_ref"
    ) == {
        "A": ("300.00", "pay", "second"),
        "B": ("90.00", "no_account", None),
        "C": ("-25.00", "recover", "third"),
        "STRANGER": ("90.00", "unregistered", None),
    }


def test_links_sellers_transitively_through_shared_accounts(tables):
    # Synthetic account tokens: A and C share no account, but each shares one with B.
    seller_accounts = ["A1", "B1", "B2", "C2", "C3", "D4", "E5", "F5"]
    rows = [
        payment(n, seller_id=seller_id, account_ref=ref)
        for n, (seller_id, ref) in enumerate(seller_accounts)
    ]
    payments = tables.payments(
        *rows, payment(20, seller_id="D"), payment(21, seller_id="E")
    )
    ledger = tables.ledger(
        sale("T1", "A", status="On Hold"), sale("T2", "C", status="Discrepancy")
    )
    assert sorted(
        collect_values(networks.find_linked_seller_groups(payments, ledger))
    ) == [
        ("A", "A", 3, 3, 2, 5),
        ("B", "A", 3, 3, 0, 5),
        ("C", "A", 3, 3, 3, 5),
        ("E", "E", 2, 1, 0, 0),
        ("F", "E", 2, 1, 0, 0),
    ]
    changes_df = networks.account_changes(payments)
    assert collect_by_key(
        changes_df, "seller_id", "previous_account", "account_ref", "other_sellers"
    ) == {
        "B": ("1", "2", 1),
        "C": ("2", "3", 0),
    }
