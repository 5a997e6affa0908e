"""Test sketch error bounds, and check outlier trimming against a pure-Python reference."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.builders import collect_by_key, sale, seller
from tests.cross_check import connect
from tillbook.operators import sketches
from tillbook.operators.outliers import find_gmv_outliers
from tillbook.queries import audit, dashboard

MATCHED_SALES_SQL = "payout_ledger JOIN sellers USING (seller_id)"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir):
    return str(sample_data / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_active_sellers_are_within_five_percent(spark, data_dir):
    exact_result = connect(data_dir).execute(f"""
        WITH days AS (
          SELECT category, transaction_date AS day, seller_id, count(*) AS sales
          FROM {MATCHED_SALES_SQL} GROUP BY ALL)
        SELECT e.category, e.day, count(DISTINCT seller_id) FILTER (e.day - d.day < 7),
               count(DISTINCT seller_id), sum(sales)
        FROM (SELECT DISTINCT category, day FROM days) e
        JOIN days d ON d.category IS NOT DISTINCT FROM e.category AND e.day - d.day BETWEEN 0 AND 29
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in exact_result.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in dashboard.approx_active_sellers(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (sellers_7d, sellers_30d, sales_30d) in expected.items():
        assert actual[key][:2] == pytest.approx(
            (sellers_7d, sellers_30d), rel=0.05, abs=2
        )
        assert actual[key][2] == sales_30d


def test_approx_quantiles_are_observed_payouts_within_rank_error(spark, data_dir):
    exact_result = connect(data_dir).execute(
        f"SELECT month, tier, list(net_payout ORDER BY net_payout) FROM {MATCHED_SALES_SQL} GROUP BY ALL"
    )
    payouts_by_group = {row[:2]: row[2] for row in exact_result.fetchall()}
    quantile_rows = dashboard.approx_payout_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(payouts_by_group)
    for row in quantile_rows:
        payouts = payouts_by_group[row.month, row.tier]
        assert row.transactions == len(payouts)
        rank_tolerance = 0.001 * len(payouts) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(payouts, row[name]) + 1
            max_rank = bisect_right(payouts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(payouts)
                <= max_rank + rank_tolerance
            )


def test_approx_quantiles_preserve_full_decimal_precision(tables):
    payouts_equal_as_doubles = [f"1234567890123456.0{n}" for n in range(10)]
    payouts_by_month = {
        "lone": ["1234567890123456.78"],
        "largest": ["9999999999999999.99"],
        "mixed": ["-9999999999999999.99"] * 5 + [7] * 85 + payouts_equal_as_doubles,
    }
    sales = [
        sale(f"{month}{n}", month=month, net_payout=payout)
        for month, payouts in payouts_by_month.items()
        for n, payout in enumerate(payouts)
    ]
    quantiles_df = sketches.estimate_payout_quantiles(
        tables.ledger(*sales), tables.sellers(seller("A", tier=None))
    )
    assert collect_by_key(quantiles_df, "month", *sketches.QUANTILES) == {
        "lone": ("1234567890123456.78",) * 4,
        "largest": ("9999999999999999.99",) * 4,
        "mixed": (
            "-9999999999999999.99",
            "7.00",
            "1234567890123456.04",
            "1234567890123456.08",
        ),
    }
    assert {dict(quantiles_df.dtypes)[name] for name in sketches.QUANTILES} == {
        "decimal(18,2)"
    }


def assert_heavy_hitters(result_df, exact_counts):
    heavy_hitters = {(row.month, row.seller_id): row for row in result_df.collect()}
    monthly_totals = defaultdict(int)
    for month, _, count in exact_counts:
        monthly_totals[month] += count
    for month, seller_id, count in exact_counts:
        if row := heavy_hitters.pop((month, seller_id), None):
            assert count >= 0.009 * monthly_totals[month]
            assert (
                abs(row.estimated_discrepancies - count)
                <= 0.001 * monthly_totals[month]
            )
            assert row.month_discrepancies == monthly_totals[month]
        else:
            assert count < 0.01 * monthly_totals[month]
    assert not heavy_hitters


def test_discrepancy_heavy_hitters_have_no_false_negatives(spark, data_dir):
    exact_counts = connect(data_dir).execute(
        """SELECT month, seller_id, count(*) FROM payout_ledger
           WHERE status = 'Discrepancy' AND seller_id IS NOT NULL GROUP BY ALL"""
    )
    assert_heavy_hitters(
        dashboard.approx_discrepancy_leaders(spark, data_dir), exact_counts.fetchall()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    seller_id_expr = """CASE WHEN id % 1000 < 10 THEN 'on the limit' WHEN id % 1000 < 18 THEN 'below'
                        WHEN id % 1000 < 350 THEN 'huge' ELSE string(id) END AS seller_id"""
    ledger_df = spark.range(300_000).selectExpr(
        "'m' AS month", "'Discrepancy' AS status", seller_id_expr
    )
    exact_counts = ledger_df.groupBy("month", "seller_id").count().collect()
    assert_heavy_hitters(
        sketches.find_discrepancy_heavy_hitters(ledger_df), exact_counts
    )


def reference_trim(sales):
    outliers = {}
    log_gmv_by_category = defaultdict(dict)
    for sale_id, category, gmv in sales:
        log_gmv_by_category[category][sale_id] = math.log(gmv)
    for remaining in log_gmv_by_category.values():
        for round_no in range(1, len(remaining)):
            mean = statistics.fmean(remaining.values())
            threshold = 3 * math.sqrt(
                statistics.fmean((x - mean) ** 2 for x in remaining.values())
            )
            outlier_ids = [
                sale_id for sale_id, x in remaining.items() if abs(x - mean) > threshold
            ]
            if not outlier_ids:
                break
            outliers |= {
                i: (round_no, "high" if remaining.pop(i) > mean else "low")
                for i in outlier_ids
            }
    return outliers


def test_sample_outliers_match_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    sales = connect(data_dir).execute(
        f"SELECT transaction_id, category, gmv FROM {MATCHED_SALES_SQL} WHERE gmv > 0"
    )
    actual = collect_by_key(
        audit.gmv_outlier_sales(spark, data_dir), "transaction_id", "round_no", "side"
    )
    assert actual == reference_trim(sales.fetchall())


def test_extreme_outlier_does_not_mask_milder_outliers(tables, as_if_large):
    typical_sales = [sale(f"U{n}", gmv="99.99") for n in range(40)]
    atypical_sales = [
        sale(i, gmv=gmv)
        for i, gmv in dict(HUGE=10**12, TINY=1, NEAR=100, FREE=0).items()
    ]
    zero_variance_sales = [sale(f"B{n}", "B", gmv="0.07") for n in range(30)]
    sellers_df = tables.sellers(seller("A", category=None), seller("B"))
    outliers_df = find_gmv_outliers(
        tables.ledger(*typical_sales, *atypical_sales, *zero_variance_sales), sellers_df
    )
    assert collect_by_key(outliers_df, "transaction_id", "round_no", "side") == {
        "HUGE": (1, "high"),
        "TINY": (2, "low"),
        "NEAR": (3, "high"),
    }
