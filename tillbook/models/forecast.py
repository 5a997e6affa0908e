"""Forecast daily payouts per category for cash planning."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.totals import with_seller_profile
from tillbook.sources.scratch import materialize

# The weighted median requires integer weights. This is the weight of the day before the cutoff.
_WEIGHT_SCALE = 10**12


def forecast_payouts(
    ledger: DataFrame,
    sellers: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_lives_days: Sequence[float] = (10, 120),
) -> DataFrame:
    """Return forecast and actual daily payouts per category, starting at ``cutoff``.

    The forecast is the category's level times a weekday seasonality factor shared by all
    categories. Both are estimated from all days before the cutoff with exponentially decaying
    weights. The level is the mean of one weighted median per half-life: a short half-life tracks
    growth, while a long one is robust to spikes such as festivals. Medians also limit the effect of
    outlier sales. Weekday factors use the longest half-life.
    """
    if horizon_days < 1 or min(half_lives_days, default=0) <= 0:
        raise ValueError("horizon_days and the half-lives must be positive")
    daily_payouts = _daily_payouts(ledger, sellers, cutoff, horizon_days)
    history = daily_payouts.filter("days_ago > 0").withColumn(
        "payout", F.expr("double(payout)")
    )

    week_window = Window.partitionBy("category", F.ceil(F.col("days_ago") / 7))
    weekday_factors = (
        history.withColumn("usual", F.avg(F.abs("payout")).over(week_window))
        # A week with a single trading day carries no information about weekday seasonality.
        .withColumn("trading_days", F.count_if(F.col("payout") != 0).over(week_window))
        .filter("trading_days > 1")
        .withColumn("weight", _decay_weight(max(half_lives_days)).cast("double"))
        .groupBy("weekday")
        .agg(F.expr("sum(weight * abs(payout) / usual) / sum(weight) AS factor"))
    )
    category_window = Window.partitionBy("category")

    def estimate_level(half_life: float) -> Column:
        deseasonalized = F.when(F.col("days_ago") > 0, F.try_divide("payout", "factor"))
        return F.percentile(deseasonalized, 0.5, _decay_weight(half_life)).over(
            category_window
        )

    forecast = (
        sum(map(estimate_level, half_lives_days))
        / len(half_lives_days)
        * F.nvl("factor", F.lit(1.0))
    )
    # Safe to broadcast: there are at most seven weekday factors, regardless of ledger size.
    return (
        daily_payouts.join(F.broadcast(weekday_factors), "weekday", "left")
        .withColumn("forecast_payout", F.coalesce(F.round(forecast, 2), F.lit(0.0)))
        .filter("days_ago <= 0")
        .withColumnsRenamed({"day": "forecast_date", "payout": "actual_payout"})
        .select("category", "forecast_date", "forecast_payout", "actual_payout")
    )


def _decay_weight(half_life: float) -> Column:
    elapsed_half_lives = (F.greatest("days_ago", F.lit(1)) - 1) / half_life
    return F.floor(_WEIGHT_SCALE * F.pow(0.5, elapsed_half_lives)) + 1


def _daily_payouts(
    ledger: DataFrame, sellers: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily payouts through the horizon for categories with pre-cutoff sales."""
    end_date = cutoff + timedelta(days=horizon_days - 1)
    actuals = materialize(
        with_seller_profile(
            ledger.filter(F.col("transaction_date") <= end_date), sellers, "category"
        )
        .groupBy("category", F.col("transaction_date").alias("day"))
        .agg(F.sum("net_payout").alias("payout")),
        "daily-payouts",
    )
    date_spine = (
        actuals.filter(F.col("day") < cutoff)
        .groupBy("category")
        .agg(F.min("day").alias("start"))
        .select("*", F.explode(F.sequence("start", F.lit(end_date))).alias("day"))
    )
    return (
        date_spine.unionByName(actuals, allowMissingColumns=True)
        .groupBy("category", "day")
        .agg(total("payout").alias("payout"), F.count("start").alias("in_calendar"))
        .filter("in_calendar > 0")
        .withColumns(
            {"weekday": F.weekday("day"), "days_ago": F.datediff(F.lit(cutoff), "day")}
        )
    )
