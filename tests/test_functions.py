"""Test the row-level column functions and the policy that configures them."""

import math
from dataclasses import replace
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook import DEFAULT_POLICY, Policy
from tillbook.functions.money import percent
from tillbook.functions.risk import risk_tier
from tillbook.functions.settlement import commission_amount, commission_rate
from tillbook.plans.query_bank import load_statement

AMOUNTS = st.decimals(min_value=-(10**15), max_value=10**15, places=2)
ROUNDING_EDGE_CASES = [
    (1, 800),
    (-1, 800),
    (1, -800),
    (1, 0),
    ("8004999999.99", 100_000_000_000),
]


def make_df(spark, rows, **column_types):
    return spark.createDataFrame(pa.table(list(zip(*rows)), pa.schema(column_types)))


def exact_percent(part, whole):
    if not whole:
        return None
    basis_points = Fraction(part) / Fraction(whole) * 10_000
    magnitude = math.floor(abs(basis_points) + Fraction(1, 2))
    return Decimal(magnitude if basis_points > 0 else -magnitude).scaleb(-2)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=20, max_size=60))
@example([(Decimal(part), Decimal(whole)) for part, whole in ROUNDING_EDGE_CASES])
def test_percent_is_exact_in_dataframe_api_and_sql(spark, pairs):
    spark.sql(load_statement("create_percent"))
    df = make_df(spark, pairs, part=pa.decimal128(28, 2), whole=pa.decimal128(28, 2))
    actual = df.select(
        percent("part", "whole"), F.expr("percent(part, whole)")
    ).collect()
    assert actual == [(exact_percent(*pair),) * 2 for pair in pairs]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(AMOUNTS, st.decimals(0, 1, places=4)), min_size=20, max_size=60)
)
@example([(Decimal(gmv), Decimal("0.15")) for gmv in ("7.50", "8.50", "-7.50")])
def test_commission_rounds_half_to_even(spark, pairs):
    df = make_df(spark, pairs, gmv=pa.decimal128(18, 2), rate=pa.decimal128(5, 4))
    actual = [row[0] for row in df.select(commission_amount("gmv", "rate")).collect()]
    assert actual == [
        (gmv * rate).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for gmv, rate in pairs
    ]


def evaluate_expression(spark, values, column_fn):
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_reduced_rate_requires_exact_tier_match(spark):
    tiers = ["Platinum", "Gold", "Silver", "Bronze", "gold", "Silver ", None]
    expected = ["0.08", "0.10", "0.12", "0.15", "0.15", "0.15", "0.15"]
    assert evaluate_expression(spark, tiers, commission_rate) == [
        Decimal(rate) for rate in expected
    ]


def test_policy_supports_flat_commission_rate(spark):
    flat_rate_policy = Policy(commission_rates={}, standard_rate=Decimal("0.1125"))
    rates = evaluate_expression(
        spark, ["Gold"], lambda tier: commission_rate(tier, flat_rate_policy)
    )
    assert rates == [Decimal("0.1125")]


def test_risk_tier_upper_bounds_are_inclusive(spark):
    tiers = evaluate_expression(spark, [0, 3, 4, 8, 9, 15, 16, 999, 1000], risk_tier)
    assert tiers == [
        "Low",
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Critical",
        "Critical",
        None,
    ]


def test_critical_tier_can_be_unbounded(spark):
    policy = replace(DEFAULT_POLICY, risk_ceiling=None)
    tiers = evaluate_expression(
        spark, [15, 10**6, None], lambda score: risk_tier(score, policy)
    )
    assert tiers == ["High", "Critical", None]


@pytest.mark.parametrize(
    "mistake",
    [
        {"standard_rate": 0.15},
        {"standard_rate": Decimal("0.12345")},
        {"commission_rates": {"Gold": Decimal(10)}},
        {"pending_points": -1},
        {"risk_tier_tops": (3, 3, 15)},
        {"risk_ceiling": 15},
    ],
)
def test_invalid_policy_is_rejected(mistake):
    with pytest.raises(ValueError):
        Policy(**mistake)
