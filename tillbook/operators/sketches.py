"""Dashboard estimates from mergeable sketches: one scan each, and only sketches are shuffled."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.totals import with_seller_profile
from tillbook.policy import DISCREPANCY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MAX_SKETCH_VALUE = Decimal("9999999999999.99")


def active_sellers(
    ledger: DataFrame, sellers: DataFrame, log_buckets: int = 14
) -> DataFrame:
    """Estimate distinct sellers over rolling 7- and 30-day windows, per category and day.

    Daily HyperLogLog sketches are merged over each window. The default of ``2 ** 14`` buckets gives
    a standard error of 0.8%.
    """
    daily_sketches = (
        with_seller_profile(ledger, sellers, "category")
        .groupBy("category", "transaction_date")
        .agg(
            # Hash first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("seller_id"), log_buckets).alias("sketch"),
            F.count("*").alias("sales"),
        )
        .withColumn("day_number", F.unix_date("transaction_date"))
    )
    base_window = Window.partitionBy("category").orderBy("day_number")
    window_7d = base_window.rangeBetween(-6, 0)
    window_30d = base_window.rangeBetween(-29, 0)
    return daily_sketches.select(
        "category",
        "transaction_date",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_7d)).alias(
            "active_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window_30d)).alias(
            "active_30d"
        ),
        F.sum("sales").over(window_30d).alias("transactions_30d"),
    )


def estimate_payout_quantiles(
    ledger: DataFrame, sellers: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate payout quantiles per month and tier.

    Each estimate is an actual payout, with a relative rank error of at most ``1 / accuracy``.

    The sketch stores doubles, which have 15 digits of precision. Payouts with more digits are
    ranked exactly instead; the scan for these outliers skips Parquet row groups that contain none.
    """
    payout = F.col("net_payout")
    is_outlier = (payout < -_MAX_SKETCH_VALUE) | (payout > _MAX_SKETCH_VALUE)
    clamped_payout = F.least(
        F.greatest(payout, F.lit(-_MAX_SKETCH_VALUE)), F.lit(_MAX_SKETCH_VALUE)
    )
    group_key = F.struct("month", "tier").alias("group")
    estimates = (
        with_seller_profile(ledger, sellers, "tier")
        .groupBy("month", "tier")
        .agg(
            F.count("*").alias("transactions"),
            F.percentile_approx(
                clamped_payout, list(QUANTILES.values()), accuracy
            ).alias("estimates"),
            F.min(F.when(~is_outlier, payout)).alias("least"),
            F.max(F.when(~is_outlier, payout)).alias("most"),
        )
    )
    tail_window = Window.partitionBy("group", payout < 0).orderBy(F.abs(payout).desc())
    outliers = (
        with_seller_profile(ledger.filter(is_outlier), sellers, "tier")
        .groupBy(group_key, payout)
        .count()
    )
    outliers = outliers.withColumn(
        "beyond", F.sum("count").over(tail_window) - F.col("count")
    )

    def build_quantile_expr(index: int, quantile: float) -> Column:
        rank = F.ceil(quantile * F.col("transactions"))
        tail_offset = F.when(payout < 0, rank - 1).otherwise(
            F.col("transactions") - rank
        )
        exact = F.when(
            (tail_offset - F.col("beyond")).between(0, F.col("count") - 1), payout
        )
        estimate = F.least(F.greatest(F.col("estimates")[index], "least"), "most")
        return F.coalesce(F.max(exact), F.max(estimate))

    return (
        estimates.select("*", group_key)
        .join(outliers, "group", "left")
        .groupBy("month", "tier", "transactions")
        .agg(
            *(
                build_quantile_expr(i, q).alias(name)
                for i, (name, q) in enumerate(QUANTILES.items())
            )
        )
    )


def find_discrepancy_heavy_hitters(
    ledger: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find sellers that account for at least ``min_share`` of a month's discrepancies.

    There are no false negatives. Counts are off by at most ``tolerance`` of the monthly total, and
    sellers up to ``tolerance`` below the threshold may also be returned.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("tolerance must lie between 0 and min_share")
    # A frequent-items sketch with n counters has error <= 3.5 / n, here under half the tolerance.
    num_counters = math.ceil(8 / tolerance)
    share_threshold = min_share - tolerance / 2
    max_items = min(math.ceil(1 / (min_share - tolerance)), num_counters)
    top_sellers = F.expr(f"approx_top_k(seller_id, {max_items}, {num_counters})")
    return (
        ledger.filter((F.col("status") == DISCREPANCY) & F.isnotnull("seller_id"))
        .groupBy("month")
        .agg(top_sellers.alias("leaders"), F.count("*").alias("month_discrepancies"))
        .selectExpr(
            "month",
            "inline(leaders) AS (seller_id, estimated_discrepancies)",
            "month_discrepancies",
        )
        .filter(
            F.col("estimated_discrepancies")
            >= F.col("month_discrepancies") * share_threshold
        )
    )
