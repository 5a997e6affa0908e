"""Tests for the ML models: holdout accuracy, data leakage and degenerate input."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_by_key, collect_values, payment, sale, seller
from tests.cross_check import connect
from tillbook.models import discrepancy, refunds
from tillbook.models.anomalies import score_seller_anomalies
from tillbook.models.early_warning import predict_watchlist_risk
from tillbook.models.forecast import forecast_payouts
from tillbook.models.rates import RateModel
from tillbook.models.segments import FEATURES, cluster_sellers
from tillbook.queries import predictions
from tillbook.sources.tables import DataFolder

CUTOFF = predictions.LAST_QUARTER


@pytest.fixture(scope="module")
def data(spark, sample_data):
    return DataFolder(spark, sample_data / "sf0.01")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def override_sales_from_cutoff(ledger, cutoff, **values):
    """Return the ledger with the given columns overridden for sales on or after the cutoff."""
    is_holdout = F.col("transaction_date") >= cutoff
    return ledger.withColumns(
        {c: F.when(is_holdout, v).otherwise(F.col(c)) for c, v in values.items()}
    )


def to_sorted_pandas(df, *keys):
    return df.orderBy(*keys).toPandas()


def test_discrepancy_model_ranks_well_without_label_leakage(spark, data):
    scored = to_sorted_pandas(
        predictions.discrepancy_likelihood(spark, data.path), "transaction_id"
    )
    assert len(scored) == data.ledger.where(F.col("transaction_date") >= CUTOFF).count()
    assert scored.probability.between(0, 1).all()
    assert area_under_roc(scored.probability, scored.is_discrepancy) > 0.67
    assert scored.probability.mean() == pytest.approx(
        scored.is_discrepancy.mean(), rel=0.2
    )

    label_overrides = {
        "status": "Discrepancy",
        "discrepancy_amount": 9,
        "net_payout": 1,
    }
    altered = override_sales_from_cutoff(data.ledger, CUTOFF, **label_overrides)
    holdout = altered.where(F.col("transaction_date") >= CUTOFF)
    rescored_df = discrepancy.score(
        discrepancy.train(altered, data.sellers, CUTOFF), holdout, data.sellers
    )
    assert np.allclose(
        to_sorted_pandas(rescored_df, "transaction_id").probability,
        scored.probability,
        1e-9,
        0,
    )


def test_refund_model_beats_mean_baseline_without_label_leakage(spark, data):
    scored = to_sorted_pandas(
        predictions.refund_reserve_estimate(spark, data.path), "transaction_id"
    )
    mse = ((scored.expected_share - scored.actual_share) ** 2).mean()
    assert scored.expected_share.between(0, 1).all()
    assert mse < 0.97 * scored.actual_share.var(ddof=0)

    altered = override_sales_from_cutoff(
        data.ledger, CUTOFF, refund_amount=50, status="On Hold", net_payout=1
    )
    holdout = altered.where(F.col("transaction_date") >= CUTOFF)
    rescored_df = refunds.score(
        refunds.train(altered, data.sellers, CUTOFF), holdout, data.sellers
    )
    rescored = to_sorted_pandas(rescored_df, "transaction_id")
    assert np.allclose(rescored.expected_share, scored.expected_share, 1e-9, 0)


@pytest.mark.parametrize(
    "history",
    [[], ["Processed"], ["Discrepancy"], ["Processed", "Discrepancy"]],
    ids=str,
)
def test_model_with_minimal_training_data_scores_edge_case_sales(tables, history):
    train_rows = [
        sale(f"E{n}", day="2024-01-01", status=status)
        for n, status in enumerate(history)
    ]
    holdout_rows = [
        sale("T1"),
        sale("T2", None, gmv=-5, payment_method=None, shipping_fee=None),
    ]
    sellers = tables.sellers(seller("A", tier=None))
    model = discrepancy.train(
        tables.ledger(*train_rows, *holdout_rows), sellers, CUTOFF
    )
    scores = collect_values(
        discrepancy.score(model, tables.ledger(*holdout_rows), sellers), "probability"
    )
    assert len(scores) == 2 and all(0 <= score <= 1 for score in scores)


def test_refund_share_is_clamped_between_zero_and_one(tables):
    refund_amounts = {"NONE": None, "PART": 25, "MORE": 150, "BACK": -5}
    sales = [
        sale(txn_id, refund_amount=refund) for txn_id, refund in refund_amounts.items()
    ]
    ledger = tables.ledger(*sales, sale("FREE", gmv=0))
    sellers = tables.sellers()
    scored = refunds.score(refunds.train(ledger, sellers, CUTOFF), ledger, sellers)
    shares = collect_by_key(scored, "transaction_id", "actual_share")
    assert shares == {"NONE": 0, "PART": 0.25, "MORE": 1, "BACK": 0}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data):
    cutoff = predictions.LAST_FOUR_WEEKS
    keys = ("category", "forecast_date")
    actuals_cursor = connect(data.path).execute(
        """SELECT category, transaction_date, sum(net_payout)
           FROM payout_ledger JOIN sellers USING (seller_id) GROUP BY ALL"""
    )
    payouts = {row[:2]: row[2] for row in actuals_cursor.fetchall()}
    rows = predictions.payout_forecast(spark, data.path).orderBy(*keys).collect()
    assert len(rows) == 28 * len(
        {category for category, day in payouts if day < cutoff}
    )
    error = naive_error = 0
    for category, day, forecast, actual in rows:
        assert actual == payouts.get((category, day), 0)
        baseline_day = cutoff + timedelta(days=(day - cutoff).days % 7 - 7)
        error += abs(forecast - float(actual))
        naive_error += abs(float(payouts.get((category, baseline_day), 0) - actual))
    assert error < 0.85 * naive_error

    rerun_df = forecast_payouts(
        override_sales_from_cutoff(data.ledger, cutoff, net_payout=1),
        data.sellers,
        cutoff,
    )
    forecasts = collect_values(rerun_df.orderBy(*keys), "forecast_payout")
    assert forecasts == pytest.approx([row.forecast_payout for row in rows], rel=1e-12)


def test_forecast_learns_weekly_seasonality_and_includes_inactive_categories(tables):
    days = [CUTOFF - timedelta(days=n) for n in range(1, 57)]
    seasonal_sales = [
        sale(str(d), day=d, net_payout=300 if d.weekday() == 5 else 100) for d in days
    ]
    ledger = tables.ledger(
        *seasonal_sales, sale("OLD", "B", "2021-01-01"), sale("NEW", "C", CUTOFF)
    )
    sellers = tables.sellers(
        seller("A", category=None), seller("B"), seller("C", category="New")
    )
    rows = forecast_payouts(ledger, sellers, CUTOFF, horizon_days=7).collect()
    assert len(rows) == 14
    for row in rows:
        weekday_payout = 300 if row.forecast_date.weekday() == 5 else 100
        assert row.forecast_payout == pytest.approx(
            0 if row.category else weekday_payout
        )


def test_forecast_weights_full_history_by_recency(tables):
    payout_by_day = {
        CUTOFF - timedelta(days=n): 100 if n <= 196 else 500 for n in range(1, 701)
    }
    ledger = tables.ledger(
        *(sale(str(day), day=day, net_payout=p) for day, p in payout_by_day.items())
    )
    for half_life, expected in ((30, 100), (3000, 500)):
        forecast = forecast_payouts(
            ledger, tables.sellers(seller("A")), CUTOFF, 1, [half_life]
        )
        assert collect_values(forecast, "forecast_payout") == [expected]


def test_every_categorical_feature_value_gets_a_weight(spark):
    train_df = spark.range(20_000).selectExpr(
        "'A' AS seller_id", "id % 5000 AS shelf", "double(id % 2) AS label"
    )
    weights = RateModel.fit(train_df, ["shelf"]).base.weights["shelf"]
    assert len(weights) == 5000
    assert all(weight * (int(shelf) % 2 - 0.5) > 0 for shelf, weight in weights.items())


def test_early_warning_beats_previous_quarter_baseline_without_leakage(spark, data):
    scored = to_sorted_pandas(
        predictions.seller_risk_early_warning(spark, data.path), "seller_id"
    )
    expected = connect(data.path).execute(
        f"""SELECT seller_id, sum(points) FILTER (day < 0), sum(if(day >= 0, points, 0)) > 10
            FROM (SELECT seller_id, transaction_date - DATE '{CUTOFF}' AS day,
                         coalesce(list_position(['Pending', 'On Hold', 'Discrepancy'], status), 0)
                           AS points
                  FROM payout_ledger JOIN sellers USING (seller_id))
            WHERE day BETWEEN -92 AND 91 GROUP BY ALL HAVING min(day) < 0 ORDER BY seller_id"""
    )
    actual = scored.drop(columns="probability").itertuples(index=False, name=None)
    assert list(actual) == expected.fetchall()
    labels = scored.reached_watchlist
    assert area_under_roc(scored.probability, labels) > 0.9
    naive_error = ((scored.recent_points > 10) != labels).mean()
    assert ((scored.probability - labels) ** 2).mean() < 0.85 * naive_error

    altered = override_sales_from_cutoff(data.ledger, CUTOFF, status="Discrepancy")
    rescored = to_sorted_pandas(
        predict_watchlist_risk(altered, data.sellers, CUTOFF), "seller_id"
    )
    assert np.allclose(rescored.probability, scored.probability, 1e-9, 0)


def test_early_warning_works_without_backtest_history(tables):
    discrepancy_sales = [
        sale(f"T{n}", "A", "2024-09-20", status="Discrepancy") for n in range(9)
    ]
    ledger = tables.ledger(*discrepancy_sales, sale("OK", "B", "2024-07-20"))
    scored = predict_watchlist_risk(
        ledger, tables.sellers(seller("A"), seller("B")), CUTOFF
    )
    probabilities = collect_by_key(scored, "seller_id", "probability")
    assert 0 < probabilities["B"] < 0.5 < probabilities["A"] < 1


def test_segments_are_compact_and_features_match_sql(spark, data):
    segmented = to_sorted_pandas(
        predictions.seller_segments(spark, data.path), "seller_id"
    )
    features = segmented[list(FEATURES)]
    expected = connect(data.path).execute(
        """SELECT ln(count(*)), ln(1 + greatest(avg(gmv), 0)), avg(if(refund_amount > 0, 1, 0)),
                  avg(if(status = 'Discrepancy', 1, 0)), avg(if(status = 'On Hold', 1, 0))
           FROM payout_ledger JOIN sellers USING (seller_id)
           GROUP BY seller_id ORDER BY seller_id"""
    )
    assert np.allclose(features, expected.fetchall())
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [scaled[segmented.segment == n].mean(axis=0) for n in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segmented.segment).mean() > 0.98
    assert distances.min(axis=1).sum() < 0.6 * (scaled**2).sum()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(tables, count):
    ledger = tables.ledger(*(sale(f"T{n}", f"S{n}", gmv=-1) for n in range(count)))
    segmented = cluster_sellers(
        ledger, tables.sellers(*(seller(f"S{n}") for n in range(3)))
    )
    assert collect_values(segmented, "segment", "log_ticket") == [(0, 0.0)] * count


def test_flags_injected_anomalies_but_not_marketplace_wide_spike(tables):
    rng = random.Random(6)
    injected = {
        ("S0", 8): "refunds",
        ("S1", 9): "holds",
        ("S2", 10): "sales",
        ("S3", 11): "sale_size",
        ("S4", 12): "failed_payments",
    }
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(26)]
    sales, payments = [], []
    for seller_id in (f"S{n}" for n in range(20)):
        # S5 has a baseline refund rate of 50%, so its refunds should not be flagged.
        base_refund_rate = 0.5 if seller_id == "S5" else 0.05
        for week, monday in enumerate(mondays):
            anomaly = injected.get((seller_id, week))
            volume = (
                rng.randint(17, 23)
                * (3 if week == 20 else 1)
                * (5 if anomaly == "sales" else 1)
            )
            for _ in range(volume):
                gmv = round(
                    rng.lognormvariate(9 if anomaly == "sale_size" else 6, 1), 2
                )
                refund = (
                    1
                    if rng.random()
                    < (0.8 if anomaly == "refunds" else base_refund_rate)
                    else None
                )
                held = rng.random() < (0.8 if anomaly == "holds" else 0.03)
                failed = rng.random() < (0.8 if anomaly == "failed_payments" else 0.02)
                status = "On Hold" if held else "Processed"
                outcome = "Failed" if failed else "Paid"
                index = len(sales)
                values = {"gmv": gmv, "refund_amount": refund, "status": status}
                sales.append(sale(f"T{index}", seller_id, monday, **values))
                paid_on = monday + timedelta(
                    weeks=0 if failed else rng.choice([0, 1, 1, 2])
                )
                payments.append(
                    payment(index, at=paid_on, seller_id=seller_id, outcome=outcome)
                )
    sellers = tables.sellers(*(seller(f"S{n}") for n in range(20)))
    scores = score_seller_anomalies(
        tables.ledger(*sales), sellers, tables.payments(*payments)
    )
    flagged = scores.where("is_anomaly").collect()
    assert {
        (r.seller_id, mondays.index(r.week_start)): r.top_signal for r in flagged
    } == injected


def test_anomaly_scores_are_finite_for_every_week_on_edge_case_data(spark, awkward_dir):
    scores = predictions.seller_anomaly_scores(spark, awkward_dir).toPandas()
    assert np.isfinite(scores.select_dtypes("number")).all(axis=None)
    for _, weeks in scores.groupby("seller_id").week_start:
        assert sorted(weeks) == [
            min(weeks) + timedelta(weeks=n) for n in range(len(weeks))
        ]
