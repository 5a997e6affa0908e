"""Detect outlier sales by iterative sigma clipping of log GMV within each category."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.operators.totals import with_seller_profile
from tillbook.sources.scratch import materialize


def find_gmv_outliers(
    ledger: DataFrame, sellers: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Return sales with log GMV over ``z_threshold`` standard deviations from the category mean.

    Extreme values inflate the standard deviation and mask milder outliers, so the test is repeated
    on the remaining sales until convergence. ``round_no`` is the iteration that removed a sale.

    A category's remaining values always form a single interval, so the iterations run on a price
    histogram and carry forward two limits per category. The ledger itself is scanned only twice.
    """
    if z_threshold <= 0:
        raise ValueError("deviations must be positive")
    # Wrap the category in a struct to make the join key null-safe.
    category_key = F.struct("category").alias("peers")
    log_gmv = F.log("gmv").alias("x")
    sales = with_seller_profile(ledger.filter("gmv > 0"), sellers, "category")
    histogram = sales.groupBy("category", "gmv").count()
    log_histogram = materialize(
        histogram.select(category_key, log_gmv, "count"), "prices"
    )

    limits = log_histogram.groupBy("peers").agg(
        F.expr("sum(x * count) / sum(count) AS mean"),
        F.expr("double('-inf') AS low"),
        F.expr("double('inf') AS high"),
    )
    limits_by_iteration = []
    for iteration in itertools.count(1):
        limits = materialize(
            _recompute_limits(log_histogram, limits, z_threshold), "limits"
        )
        limits_by_iteration.append(limits.withColumn("round_no", F.lit(iteration)))
        if limits.isEmpty():
            break

    all_limits = reduce(DataFrame.unionByName, limits_by_iteration)
    category_limits = all_limits.groupBy("peers").agg(
        F.expr("max(low) AS low"),
        F.expr("min(high) AS high"),
        F.expr("sort_array(collect_list(struct(round_no, low, high))) AS steps"),
    )
    return (
        lookup_join(
            sales.select("*", category_key, log_gmv),
            category_limits,
            "peers",
            spread_by="transaction_id",
        )
        .filter("x < low OR x > high")
        .withColumn("step", F.expr("filter(steps, s -> x < s.low OR x > s.high)[0]"))
        .selectExpr(
            "transaction_id",
            "seller_id",
            "category",
            "gmv",
            "step.round_no",
            "if(x > step.high, 'high', 'low') AS side",
        )
    )


def _recompute_limits(
    log_histogram: DataFrame, limits: DataFrame, z_threshold: float
) -> DataFrame:
    """Return the next iteration's limits for categories that still have values outside them."""
    inliers = lookup_join(log_histogram, limits, "peers", spread_by="x").filter(
        "x BETWEEN low AND high"
    )
    # Center the moments on the previous mean to avoid catastrophic cancellation in the variance.
    moments = inliers.groupBy("peers", "mean", "low", "high").agg(
        F.expr("sum(count * (x - mean)) / sum(count) AS drift"),
        F.expr("sum(count * (x - mean) * (x - mean)) / sum(count) AS mean_square"),
        F.min("x").alias("least"),
        F.max("x").alias("most"),
    )
    mean = F.expr("mean + drift")
    max_deviation = (
        F.expr("sqrt(greatest(mean_square - drift * drift, 0))") * z_threshold
    )
    return (
        moments.withColumns(
            {
                "mean": mean,
                "low": F.greatest("low", mean - max_deviation),
                "high": F.least("high", mean + max_deviation),
            }
        )
        .filter("least < most AND (least < low OR most > high)")
        .select("peers", "mean", "low", "high")
    )
