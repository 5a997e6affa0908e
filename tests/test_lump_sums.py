"""Test that lump-sum payments built from known sales are matched back to those sales."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import payment, sale
from tests.cross_check import connect
from tillbook.operators import subset_search, subset_sums
from tillbook.operators.lump_sums import decompose_lump_sums
from tillbook.operators.subset_sums import CandidatePrice, find_subset
from tillbook.queries.bank import lump_sum_decomposition


def collect_payment_matches(result_df):
    """Map each payment ID to its set of matched transaction IDs, or to its finding if unmatched."""
    matches = {}
    for row in result_df.collect():
        if row.finding in ("explained", "single_sale"):
            matches.setdefault(row.payment_id, set()).add(row.transaction_id)
        else:
            assert row.payment_id not in matches
            matches[row.payment_id] = row.finding
    return matches


def make_seller_sales(seller_id, *payouts, day="2024-10-01"):
    return [
        sale(f"{seller_id}{n}", seller_id, day, net_payout=p)
        for n, p in enumerate(payouts)
    ]


def test_matches_generated_lump_sums_to_their_sales(tables, as_if_large):
    rng = random.Random(5)
    sales, payments, expected = [], [], {}
    for seller_id, num_weeks in (("HOT", 30), ("B", 4), ("C", 3)):
        for week in range(num_weeks):
            day = date(2024, 1, 1) + timedelta(weeks=week)
            batch_size = 40 if week == 1 else rng.randint(3, 7)
            payouts = {
                f"{seller_id}-{week:02d}-{n:02d}": Decimal(rng.randint(10**5, 10**8))
                / 100
                for n in range(batch_size)
            }
            sales += [sale(i, seller_id, day, net_payout=p) for i, p in payouts.items()]
            paid_ids = set(
                payouts
                if week == 1
                else rng.sample(sorted(payouts), batch_size - week % 2)
            )
            amount = sum(payouts[i] for i in paid_ids)
            paid_on = day + timedelta(days=9)
            expected[len(payments)] = paid_ids
            payments.append(
                payment(len(payments), None, amount, paid_on, seller_id=seller_id)
            )
    result_df = decompose_lump_sums(
        tables.ledger(*sales), tables.payments(*payments, payments[0])
    )
    assert collect_payment_matches(result_df) == expected


def test_matches_only_unambiguous_payments_and_never_reuses_sales(tables):
    sales = [
        *make_seller_sales("TWICE", 11, 23),
        *make_seller_sales("TIE", 50, 50, 50),
        *make_seller_sales("CHAIN", 1, 10, 100, 10),
        *make_seller_sales("CHAIN-", 1),
        *make_seller_sales("OLD", 7, 9, day="2024-08-01"),
        *make_seller_sales("PAID", 3, 1000, 2000, 5),
        sale("TXN77", "PAID", "2024-09-30", net_payout=8),
    ]
    payments = [
        payment(1, None, 34, "2024-10-06", seller_id="TWICE"),
        payment(2, None, 34, "2024-10-05", seller_id="TWICE"),
        payment(3, None, 100, seller_id="TIE"),
        payment(4, None, 110, seller_id="CHAIN"),
        payment(5, None, 11, seller_id="CHAIN"),
        payment(6, None, 16, seller_id="OLD"),
        payment(7, "PAID1", 1000, seller_id="PAID"),
        payment(8, None, 2000, seller_id="PAID"),
        payment(9, None, 8, seller_id="PAID", narration="for txn77"),
        payment(10, None, 8, seller_id="PAID"),
        payment(11, None, 34, seller_id=None),
        payment(12, None, 150, seller_id="TIE", outcome="Failed"),
    ]
    assert collect_payment_matches(
        decompose_lump_sums(tables.ledger(*sales), tables.payments(*payments))
    ) == {
        1: "unexplained",
        2: {"TWICE0", "TWICE1"},
        3: "ambiguous",
        4: {"CHAIN2", "CHAIN3"},
        5: {"CHAIN0", "CHAIN1"},
        6: "unexplained",
        8: {"PAID2"},
        9: {"TXN77"},
        10: {"PAID0", "PAID3"},
        11: "unexplained",
    }


def test_non_contiguous_matches_agree_with_brute_force(tables):
    rng = random.Random(8)
    sales, payments, expected = [], [], {}
    for payment_id in range(40):
        seller_id = f"S{payment_id}-"
        payouts = {
            f"{seller_id}{n:02d}": 1_000 * rng.randint(1, 2_500) for n in range(11)
        }
        sales += [
            sale(i, seller_id, net_payout=payout) for i, payout in payouts.items()
        ]
        ids = sorted(payouts)
        amount = sum(payouts[i] for i in (ids[0], *rng.sample(ids[1:-1], 2), ids[-1]))
        amount += 1_000 * (payment_id % 4 == 0)
        subsets = (
            s for size in range(1, 12) for s in itertools.combinations(range(11), size)
        )
        matches = [s for s in subsets if sum(payouts[ids[n]] for n in s) == amount]
        if all(subset[-1] - subset[0] >= 8 for subset in matches):
            payments.append(payment(payment_id, None, amount, seller_id=seller_id))
            finding = "ambiguous" if matches else "unexplained"
            expected[payment_id] = (
                {ids[n] for n in matches[0]} if len(matches) == 1 else finding
            )
    result_df = decompose_lump_sums(tables.ledger(*sales), tables.payments(*payments))
    assert collect_payment_matches(result_df) == expected
    assert "ambiguous" in expected.values() and "unexplained" in expected.values()


def test_search_expands_to_all_pages_of_prices(tables, monkeypatch):
    monkeypatch.setattr(subset_search, "PRICES_PER_PAGE", 16)
    payouts = {f"T{n:03d}": 500_000 + 2 * n for n in range(200)} | {"T000": 600_001}
    ledger_df = tables.ledger(
        *(sale(i, net_payout=payout) for i, payout in payouts.items())
    )
    payments_df = tables.payments(
        payment(1, None, 1_100_381), payment(2, None, 1_000_101)
    )
    assert collect_payment_matches(decompose_lump_sums(ledger_df, payments_df)) == {
        1: {"T000", "T190"},
        2: "unexplained",
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.builds(CandidatePrice, st.integers(1, 40), st.booleans()), max_size=9),
    st.integers(1, 120),
    st.sampled_from([1, 4, 2**20]),
)
def test_find_subset_agrees_with_brute_force_for_any_table_size(
    candidates, amount, max_entries
):
    subsets = (
        s
        for size in range(len(candidates))
        for s in itertools.combinations(candidates, size + 1)
    )
    matches = [
        s
        for s in subsets
        if sum(c.price for c in s) == amount and any(c.is_recent for c in s)
    ]
    with patch.object(subset_sums, "TABLE_ENTRIES", max_entries):
        result = find_subset(amount, Counter(candidates))
    assert result.fits == min(len(matches), 2)
    assert set(result.used) == (set(matches[0]) if len(matches) == 1 else set())


def test_find_subset_resolves_amount_near_total_of_many_sales():
    candidates = [
        CandidatePrice(price, True)
        for price in random.Random(3).sample(range(10**5, 2 * 10**5), 300)
    ]
    total = sum(candidate.price for candidate in candidates)
    assert set(
        find_subset(total - candidates[0].price, Counter(candidates)).used
    ) == set(candidates[1:])
    assert find_subset(total - 7, Counter(candidates)).fits == 0


@pytest.mark.parametrize("sales", [256, 2048])
def test_detects_ambiguity_for_high_volume_seller_without_building_sum_tables(sales):
    rng = random.Random(5)
    candidates = [
        CandidatePrice(price, rng.random() < 0.1)
        for price in rng.sample(range(5000, 40_000), sales)
    ]
    with patch.object(subset_sums, "_Sums", wraps=subset_sums._Sums) as sums_spy:
        for num_paid in (20, sales // 2, sales - 30):
            amount = sum(candidate.price for candidate in candidates[:num_paid])
            assert (
                find_subset(amount, Counter(candidates)).fits
                == subset_sums.MULTIPLE_MATCHES
            )
    sums_spy.assert_not_called()


def test_ambiguity_precheck_does_not_change_results():
    rng, outcome_counts = random.Random(7), Counter()
    for _ in range(200):
        candidates = [
            CandidatePrice(rng.randint(1, 10**5), rng.random() < 0.2) for _ in range(20)
        ]
        candidate_counts = Counter(candidates + candidates[: rng.randint(0, 1)])
        amount = rng.randint(1, sum(candidate.price for candidate in candidates))
        with patch.object(subset_sums, "_plainly_several", return_value=False):
            expected = find_subset(amount, candidate_counts)
        assert find_subset(amount, candidate_counts) == expected
        outcome_counts[expected.fits] += 1
    assert min(outcome_counts[n] for n in range(3)) > 10


def test_large_search_space_and_unrelated_sales_do_not_change_findings(tables):
    doubling_payouts = [100 * 2**n for n in range(22)]
    sales = [
        *make_seller_sales("ONE", *doubling_payouts),
        *make_seller_sales("NONE", "0.01", *doubling_payouts),
    ]
    payments = [
        payment(1, None, sum(doubling_payouts[1::2]), seller_id="ONE"),
        payment(2, None, sum(doubling_payouts[1::2]) + 50, seller_id="NONE"),
    ]
    expected = {1: {f"ONE{n}" for n in range(1, 22, 2)}, 2: "unexplained"}
    for payment_id, num_unrelated in ((3, 5), (4, 400)):
        seller_id = f"S{payment_id}-"
        sales += [
            sale(f"{seller_id}old", seller_id, "2024-08-01", net_payout=110),
            *make_seller_sales(seller_id, *range(1000, 1000 + num_unrelated)),
            sale(f"{seller_id}new", seller_id, net_payout=230),
        ]
        payments.append(payment(payment_id, None, 340, seller_id=seller_id))
        expected[payment_id] = {f"{seller_id}old", f"{seller_id}new"}
    result_df = decompose_lump_sums(tables.ledger(*sales), tables.payments(*payments))
    assert collect_payment_matches(result_df) == expected
    false_match_prob = dict(result_df.select("payment_id", "chance_of_luck").collect())
    assert (
        false_match_prob[1] > 0.5
        and false_match_prob[3] < 0.05
        and false_match_prob[4] < 0.05
    )


def test_single_sale_matches_are_one_to_one(tables, as_if_large):
    def make_txn_sales(seller_id, first_id, *payouts):
        return [
            sale(f"TXN{n}", seller_id, net_payout=p)
            for n, p in enumerate(payouts, first_id)
        ]

    sales = [
        *make_seller_sales("A", 500, 500, 70),
        *make_seller_sales("B", 300, 100, 200),
        *make_txn_sales("C", 1, 110, 230, 340),
        *make_txn_sales("D", 11, 110, 230),
        *make_txn_sales("E", 21, 50, 50, 20, 400),
        *(
            sale(f"F{day}", "F", f"2024-{day}")
            for day in ("07-01", "09-01", "09-20", "10-20")
        ),
    ]
    payments = [
        *(payment(n, None, amount) for n, amount in ((1, 500), (2, 500), (3, 570))),
        *(payment(n, None, 300, seller_id="B") for n in (4, 5)),
        payment(6, None, 340, seller_id="C", narration="TXN1 txn2"),
        payment(7, None, 340, seller_id="D", narration="TXN999 and TXN3"),
        payment(8, None, 70, seller_id="E", narration="TXN22 and others"),
        payment(9, None, 398, seller_id="E", narration="TXN24 less charges"),
        payment(10, None, 7, seller_id="E", narration="TXN24"),
        *(
            payment(n, None, 90, f"2024-09-{n + 10}", seller_id="F")
            for n in (11, 12, 13)
        ),
        payment(14, None, 90, "2024-10-20", seller_id="F"),
    ]
    assert collect_payment_matches(
        decompose_lump_sums(tables.ledger(*sales), tables.payments(*payments))
    ) == {
        1: {"A0"},
        2: {"A1"},
        3: "unexplained",
        4: {"B0"},
        5: {"B1", "B2"},
        6: {"TXN1", "TXN2"},
        7: {"TXN11", "TXN12"},
        8: {"TXN22", "TXN23"},
        9: {"TXN24"},
        10: "unexplained",
        11: {"F09-01"},
        12: {"F09-20"},
        13: "unexplained",
        14: {"F10-20"},
    }


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_explained_payments_equal_sum_of_matched_open_sales(
    spark, sample_data, awkward_dir, source
):
    data_dir = str(sample_data / "sf0.01") if source == "sample" else awkward_dir
    open_sales = connect(data_dir).execute(
        """SELECT transaction_id, seller_id, net_payout FROM payout_ledger
           ANTI JOIN (FROM bank_payments WHERE outcome = 'Paid') USING (transaction_id)
           WHERE status IN ('Processed', 'Discrepancy')"""
    )
    unmatched_sales = set(open_sales.fetchall())
    matched_totals = defaultdict(Decimal)
    result_df = lump_sum_decomposition(spark, data_dir)
    unreferenced_payments = connect(data_dir).execute(
        """SELECT payment_id FROM bank_payments
           WHERE outcome = 'Paid' AND transaction_id IS NULL AND paid_amount > 0"""
    )
    assert set(collect_payment_matches(result_df)) == {
        payment_id for (payment_id,) in unreferenced_payments.fetchall()
    }
    for row in result_df.filter("finding = 'single_sale'").collect():
        unmatched_sales.remove((row.transaction_id, row.seller_id, row.net_payout))
    for row in result_df.filter("finding = 'explained'").collect():
        unmatched_sales.remove((row.transaction_id, row.seller_id, row.net_payout))
        assert row.transaction_date <= row.paid_at.date()
        matched_totals[row.payment_id, row.paid_amount] += row.net_payout
    assert all(amount == total for (_, amount), total in matched_totals.items())
    assert source == "awkward" or len(matched_totals) > 10
