"""Predict which sellers will reach the risk watchlist in the next period."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import coalesce_zero
from tillbook.functions.risk import risk_points
from tillbook.models.logistic import fit_logistic, sigmoid
from tillbook.operators.totals import totals_by
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.scratch import materialize

# Smooth each seller's risk points per sale with this many pseudo-sales at the marketplace rate.
_PRIOR_SALES = 30
_WEIGHT_PRIOR_STD = 1.0


def predict_watchlist_risk(
    ledger: DataFrame,
    sellers: DataFrame,
    cutoff: date,
    horizon_days: int = 92,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Predict each recently active seller's probability of reaching the watchlist after ``cutoff``.

    The model is trained on point-in-time seller snapshots from earlier dates, each labelled with
    the outcome of the next ``horizon_days`` days. All training label windows end before the cutoff.
    ``reached_watchlist`` is the actual outcome for the prediction period, included for evaluation.
    """
    snapshots = materialize(
        _build_seller_snapshots(ledger, sellers, cutoff, horizon_days, policy),
        "seller-views",
    )
    is_training = F.col("moved_back") > 0
    global_rate, training_count, positive_count = snapshots.agg(
        F.expr("try_divide(sum(past_points), sum(past_sales))"),
        F.count_if(is_training),
        F.count_if(is_training & F.col("reached_watchlist")),
    ).first()
    features = _feature_columns(global_rate or 0.0, horizon_days, policy)

    if 0 < positive_count < training_count:
        training_data = snapshots.filter(is_training).select(
            array_to_vector(F.array(*features)).alias("features"),
            F.expr("double(reached_watchlist) AS label"),
            F.lit(1.0).alias("weight"),
        )
        intercept, weights = fit_logistic(
            training_data,
            training_count,
            positive_count / training_count,
            _WEIGHT_PRIOR_STD,
        )
        log_odds = intercept + sum(
            feature * weight for feature, weight in zip(features, weights)
        )
    else:
        # Fitting requires both classes, so fall back to the distance to the threshold.
        log_odds = features[0]
    return snapshots.filter(~is_training).select(
        "seller_id",
        "recent_points",
        sigmoid(log_odds).alias("probability"),
        "reached_watchlist",
    )


def _build_seller_snapshots(
    ledger: DataFrame,
    sellers: DataFrame,
    cutoff: date,
    horizon_days: int,
    policy: Policy,
) -> DataFrame:
    """Build seller snapshots at the cutoff and at offsets (``moved_back``) of a period or more."""
    days_ago = F.col("days_ago")

    def sum_if(measure: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col(measure))))

    return (
        totals_by(ledger, "seller_id", "transaction_date")
        .withColumn("points", risk_points(policy))
        .withColumn(
            "moved_back",
            F.explode(
                F.lit([0, horizon_days, horizon_days * 3 // 2, horizon_days * 2])
            ),
        )
        .withColumn(
            "days_ago",
            F.datediff(F.lit(cutoff), "transaction_date") - F.col("moved_back"),
        )
        .groupBy("seller_id", "moved_back")
        .agg(
            sum_if("transactions", days_ago > 0).alias("past_sales"),
            sum_if("points", days_ago > 0).alias("past_points"),
            sum_if("transactions", days_ago.between(1, horizon_days)).alias(
                "recent_sales"
            ),
            sum_if("points", days_ago.between(1, horizon_days)).alias("recent_points"),
            F.min(F.when(days_ago > 0, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("days_trading"),
            (
                sum_if("points", days_ago.between(1 - horizon_days, 0))
                > policy.watchlist_points
            ).alias("reached_watchlist"),
        )
        .filter("recent_sales > 0")
        .join(sellers, "seller_id", "left_semi")
    )


def _feature_columns(
    global_rate: float, horizon_days: int, policy: Policy
) -> list[Column]:
    """Return features for the distance to the watchlist threshold and for seller inactivity."""
    smoothed_rate = (F.col("past_points") + _PRIOR_SALES * global_rate) / (
        F.col("past_sales") + _PRIOR_SALES
    )
    observed_days = F.greatest("days_trading", F.lit(horizon_days / 3))
    recent_daily_sales = F.col("recent_sales") / F.least(
        observed_days, F.lit(horizon_days)
    )
    lifetime_daily_sales = F.col("past_sales") / observed_days

    # A count's standard deviation is about its square root, so use a square-root transform.
    def distance_to_threshold(points: Column) -> Column:
        return (
            F.least(F.sqrt(points) - (policy.watchlist_points + 0.5) ** 0.5, F.lit(3.0))
            * 2
        )

    missed_sales = F.least(recent_daily_sales * F.col("idle_days"), F.lit(10.0))
    return [
        distance_to_threshold(recent_daily_sales * horizon_days * smoothed_rate),
        distance_to_threshold(lifetime_daily_sales * horizon_days * smoothed_rate),
        distance_to_threshold(F.col("recent_points")),
        F.greatest(missed_sales - 3, F.lit(0.0)),
    ]
