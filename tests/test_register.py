"""Tests for seller tier history (SCD Type 2), with hand-calculated expected values."""

import pytest

from tests.builders import collect_by_key, collect_values, raw_sale, seller, update
from tillbook.operators.pricing import commission_at_sale_time
from tillbook.operators.register import build_tier_history


@pytest.fixture
def register(tables):
    updates = tables.updates(
        update(1, "A", "2025-01-05", seller_name="Renamed"),
        update(2, "A", "2025-01-10", tier="Silver"),
        update(3, "A", "2025-01-10", tier="Platinum"),
        update(4, "A", "2025-01-20 00:00:01", "delete"),
        update(5, "A", "2025-02-01", tier="Platinum"),
        update(6, "NEVER", "2025-01-01", "delete"),
    )
    return tables.sellers(seller("A", tier="Gold")), updates


def test_validity_period_ends_only_on_tier_change_or_delete(register):
    assert sorted(collect_values(build_tier_history(*register))) == [
        ("A", 1, "Gold", None, "2025-01-10 00:00:00"),
        ("A", 2, "Platinum", "2025-01-10 00:00:00", "2025-01-20 00:00:01"),
        ("A", 3, "Platinum", "2025-02-01 00:00:00", None),
    ]


def test_commission_uses_tier_as_of_start_of_sale_day(tables, register):
    feed = tables.feed(
        *(raw_sale(f"{day}", day=f"2025-01-{day:02d}") for day in (9, 10, 20, 21))
    )
    commissions = commission_at_sale_time(feed, *register)
    assert collect_by_key(
        commissions, "transaction_id", "tier_at_sale", "adjustment"
    ) == {
        "9": ("Gold", "0.00"),
        "10": ("Platinum", "-2.00"),
        "20": ("Platinum", "-2.00"),
        "21": (None, "5.00"),
    }
