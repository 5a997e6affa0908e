"""Detect weekly anomalies in seller activity relative to each seller's own baseline.

The standard alerts apply the same thresholds to every seller. This model instead compares each week
with the seller's other weeks on eight signals, each expressed as a z-score:

* observed versus expected counts, given exposure: sales, refunds, holds, payout errors, payments
  and failed payments;
* the mean log amount of sales and of payments.

Estimates for sellers with little history are shrunk towards a category prior. Expected sales are
adjusted for marketplace-wide volume, so seasonal peaks such as festival weeks are not flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.functions.money import coalesce_zero
from tillbook.operators.bank import PAID, deduplicate_payments
from tillbook.policy import DISCREPANCY, ON_HOLD
from tillbook.sources.scratch import materialize, materialize_all

# Per-row SQL expressions for sales and payment attempts, aggregated by seller and week.
_SALE_COUNT_EXPRS = {
    "sales": "1",
    "refunds": "int(refund_amount > 0)",
    "holds": f"int(status = '{ON_HOLD}')",
    "errors": f"int(status = '{DISCREPANCY}')",
    "sale_size": "ln(gmv)",
}
_ATTEMPT_COUNT_EXPRS = {
    "attempts": "1",
    "payments": f"int(outcome = '{PAID}')",
    "failed_payments": f"int(outcome != '{PAID}')",
    "payment_size": f"if(outcome = '{PAID}', ln(paid_amount), NULL)",
}

# Maps each count signal to the exposure column it is expected to be proportional to.
_EXPOSURES = {
    "sales": "pace",
    "refunds": "sales",
    "holds": "sales",
    "errors": "sales",
    "payments": "sales_falling_due",
    "failed_payments": "attempts",
}
_ONE_SIDED_SIGNALS = ("refunds", "holds", "errors", "failed_payments")
_SIZE_SIGNALS = ("sale_size", "payment_size")
_COUNT_COLUMNS = (*_EXPOSURES, "attempts")
_MOMENT_COLUMNS = tuple(
    f"{signal}_{moment}"
    for signal in _SIZE_SIGNALS
    for moment in ("n", "sum", "squares")
)

SIGNALS = (*_EXPOSURES, *_SIZE_SIGNALS)

# Strength of the category prior, in pseudo-observations, for count and size signals.
_PRIOR_EVENTS = 1
_PRIOR_SIZE_SAMPLES = 5

# Lower bounds that prevent unbounded z-scores on a seller's first event or first price change.
_MIN_EXPECTED_COUNT = 0.05
_MIN_VARIANCE = 0.01

# The mean absolute z-score expected by chance, and the per-week cap used to estimate a seller's own.
_BASELINE_Z_SCORE = 0.8
_EXTREME_Z_SCORE = 4


def score_seller_anomalies(
    ledger: DataFrame, sellers: DataFrame, payments: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return anomaly scores per registered seller and week, from first to last activity.

    Each count has an ``expected_<count>`` column and each signal a ``<signal>_z`` z-score.
    ``anomaly_score`` is the largest absolute z-score (one-sided signals count only increases),
    ``top_signal`` names that signal, and ``is_anomaly`` is true if the score exceeds ``threshold``.
    """
    weeks = _with_context(
        materialize(
            _aggregate_weekly_activity(ledger, sellers, payments), "seller-weeks"
        )
    )
    score_exprs = [
        f"greatest({name}_z, 0)" if name in _ONE_SIDED_SIGNALS else f"abs({name}_z)"
        for name in SIGNALS
    ]
    top_score = F.greatest(
        *(
            F.expr(f"struct({z} AS score, '{name}' AS signal)")
            for z, name in zip(score_exprs, SIGNALS)
        )
    )
    # A window between consecutive steps keeps each codegen stage small enough to compile.
    return (
        weeks.transform(_with_expected_counts)
        .transform(_with_leave_one_out_totals, *_MOMENT_COLUMNS)
        .transform(
            _with_z_scores,
            {name: _count_deviance_residual(name) for name in _EXPOSURES},
        )
        .transform(
            _with_z_scores, {name: _size_z_score(name) for name in _SIZE_SIGNALS}
        )
        .withColumn("worst", top_score)
        .select(
            "seller_id",
            "category",
            "week_start",
            *_EXPOSURES,
            *(f"expected_{name}" for name in _EXPOSURES),
            *(f"{name}_z" for name in SIGNALS),
            F.col("worst.score").alias("anomaly_score"),
            F.col("worst.signal").alias("top_signal"),
            (F.col("worst.score") > threshold).alias("is_anomaly"),
        )
    )


def _aggregate_weekly_activity(
    ledger: DataFrame, sellers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate counts and size moments by seller and week (from Monday), zero-filling gaps."""

    def select_events(
        df: DataFrame, date_col: str, measures: dict[str, str]
    ) -> DataFrame:
        columns = (f"{expr} AS {name}" for name, expr in measures.items())
        return df.selectExpr(
            "seller_id", f"trunc(date({date_col}), 'week') AS week_start", *columns
        )

    attempts = deduplicate_payments(
        payments, "seller_id", "paid_at", "outcome", "paid_amount"
    )
    next_active_week = F.lead("week_start").over(
        Window.partitionBy("seller_id").orderBy("week_start")
    )
    active_weeks = (
        select_events(ledger, "transaction_date", _SALE_COUNT_EXPRS)
        .unionByName(
            select_events(attempts, "paid_at", _ATTEMPT_COUNT_EXPRS),
            allowMissingColumns=True,
        )
        .groupBy("seller_id", "week_start")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
            *(F.expr(f"count({name}) AS {name}_n") for name in _SIZE_SIGNALS),
            *(F.expr(f"sum({name}) AS {name}_sum") for name in _SIZE_SIGNALS),
            *(
                F.expr(f"sum({name} * {name}) AS {name}_squares")
                for name in _SIZE_SIGNALS
            ),
        )
        .withColumn(
            "gap", F.coalesce(F.datediff(next_active_week, "week_start"), F.lit(7))
        )
        .join(sellers.select("seller_id", "category"), "seller_id")
    )
    return active_weeks.withColumn(
        "later", F.expr("explode(sequence(0, gap - 7, 7))")
    ).selectExpr(
        "seller_id",
        "category",
        "date_add(week_start, later) AS week_start",
        *(
            f"if(later = 0, coalesce({name}, 0), 0) AS {name}"
            for name in (*_COUNT_COLUMNS, *_MOMENT_COLUMNS)
        ),
    )


def _with_context(weeks: DataFrame) -> DataFrame:
    """Add the marketplace volume index (``pace``), category totals (``peers``) and sales due."""
    # Normalize weekly sales by each seller's own average, and cap each seller's weight at 10.
    avg_sales = F.avg("sales").over(Window.partitionBy("seller_id"))
    pace_expr = (
        "try_divide(sum(sales * least(10 / usual, 1)), sum(least(usual, 10))) AS pace"
    )
    weeks = weeks.withColumn("peer_group", F.struct("category"))
    totals = F.struct(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *_MOMENT_COLUMNS)),
        F.count("*").alias("pace"),
        F.sum("sales").alias("sales_falling_due"),
    )
    active_seller_weeks = weeks.withColumn("usual", avg_sales).filter("usual > 0")
    weekly_pace, peer_totals = materialize_all(
        paces=active_seller_weeks.groupBy("week_start").agg(F.expr(pace_expr)),
        peers=weeks.groupBy("peer_group").agg(totals.alias("peers")),
    )
    weeks = lookup_join(
        weeks, weekly_pace, "week_start", spread_by="seller_id", how="left"
    )
    weeks = lookup_join(weeks, peer_totals, "peer_group", spread_by="seller_id")

    # Most payouts are sent the week after the sale, and the rest one week earlier or later.
    seller_window = Window.partitionBy("seller_id").orderBy("week_start")
    lagged_sales = [F.lag("sales", offset, 0).over(seller_window) for offset in (1, 2)]
    sales_due = (F.col("sales") + 2 * lagged_sales[0] + lagged_sales[1]) / 4
    return weeks.withColumns(
        {"pace": coalesce_zero("pace"), "sales_falling_due": sales_due}
    )


def _with_leave_one_out_totals(weeks: DataFrame, *measures: str) -> DataFrame:
    """Add a ``rest`` struct with each measure summed over the seller's other weeks."""
    seller_window = Window.partitionBy("seller_id")
    other_week_totals = (
        (F.sum(name).over(seller_window) - F.col(name)).alias(name) for name in measures
    )
    return weeks.withColumn("rest", F.struct(*other_week_totals))


def _with_expected_counts(weeks: DataFrame) -> DataFrame:
    """Add expected counts and ``<signal>_reach``, the ratio of weekly to baseline exposure."""
    exposure_ratios, expected_counts = {}, {}
    for name, exposure in _EXPOSURES.items():
        prior_exposure = (
            f"{_PRIOR_EVENTS} * (peers.{exposure} + 1) / (peers.{name} + 1)"
        )
        exposure_ratios[f"{name}_reach"] = F.expr(
            f"{exposure} / (rest.{exposure} + {prior_exposure})"
        )
        estimate = f"(rest.{name} + {_PRIOR_EVENTS}) * {name}_reach"
        expected_counts[f"expected_{name}"] = F.expr(
            f"greatest({estimate}, {_MIN_EXPECTED_COUNT}D)"
        )
    weeks = _with_leave_one_out_totals(
        weeks, *_COUNT_COLUMNS, "pace", "sales_falling_due"
    )
    return weeks.withColumns(exposure_ratios).withColumns(expected_counts)


def _with_z_scores(weeks: DataFrame, by_signal: dict[str, Column]) -> DataFrame:
    """Add each z-score as ``<signal>_z``, scaled down for sellers with high dispersion."""
    z_scores = {f"{signal}_z": z_score for signal, z_score in by_signal.items()}

    def scale_by_dispersion(name: str) -> Column:
        mean_abs_z = (
            f"avg(least(abs({name}), {_EXTREME_Z_SCORE})) OVER (PARTITION BY seller_id)"
        )
        return F.expr(f"{name} / greatest({mean_abs_z} / {_BASELINE_Z_SCORE}, 1)")

    return weeks.withColumns(z_scores).withColumns(
        {z: scale_by_dispersion(z) for z in z_scores}
    )


def _count_deviance_residual(name: str) -> Column:
    """Return the Poisson deviance residual, which remains reliable for small expected counts.

    The residual is scaled down to reflect the uncertainty of a rate estimated from little exposure.
    """
    residual = f"({name} - expected_{name})"
    deviance = f"2 * (coalesce({name} * ln({name} / expected_{name}), 0) - {residual})"
    return F.expr(f"sign({residual}) * sqrt(abs({deviance}) / (1 + {name}_reach))")


def _size_z_score(name: str) -> Column:
    """Return the z-score of the week's mean log amount against the seller's other weeks."""
    baseline_n = f"(rest.{name}_n + {_PRIOR_SIZE_SAMPLES})"
    mean, mean_square = (
        f"((rest.{moment} + {_PRIOR_SIZE_SAMPLES} * peers.{moment} / peers.{name}_n) / {baseline_n})"
        for moment in (f"{name}_sum", f"{name}_squares")
    )
    variance = f"greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE}D)"
    std_error = f"sqrt({variance} * (1 / {name}_n + 1 / {baseline_n}))"
    return F.expr(
        f"if({name}_n > 0, ({name}_sum / {name}_n - {mean}) / {std_error}, 0D)"
    )
