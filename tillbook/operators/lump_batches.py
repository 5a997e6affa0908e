"""Find the batches of a seller's open sales that a lump-sum payment most likely covers.

Each sale has a ``position``, its sequence number within the seller, ordered by date. A batch covers
positions ``first`` to ``last``, excluding those set in the ``gaps`` bitmask, where bit ``n``
represents position ``last - n``.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.sources.scratch import materialize

BATCH_KEYS = ("seller_id", "first", "last", "gaps")
AMOUNT_KEYS = ("seller_id", "paise")

_POSITIONS_PER_BUCKET = 1024
_INCLUDES_POSITION = "shiftright(gaps, int(least(last - position, 31))) % 2 = 0"

# Hash an amount to one of 61 bits, as in a Bloom filter. Different bits imply different amounts.
_AMOUNT_BITMASK = "shiftleft(1L, int(paise % 61))"


def filter_within_delay(array_column: str, max_delay_days: int) -> Column:
    """Filter an array to the elements whose ``day`` is 0 to ``max_delay_days`` before ``paid_at``."""
    paid_on = F.to_date("paid_at")
    return F.filter(
        array_column, lambda x: F.datediff(paid_on, x.day).between(0, max_delay_days)
    )


def explode_delay_window(max_delay_days: int) -> Column:
    """Generate one row per day in the delay window, 0 to ``max_delay_days`` before ``paid_at``."""
    paid_on = F.to_date("paid_at")
    return F.explode(F.sequence(F.date_sub(paid_on, max_delay_days), paid_on))


def find_candidate_batches(
    lump_payments: DataFrame, sales: DataFrame, max_delay_days: int, batch_span: int
) -> DataFrame:
    """Find batches that sum to one of the seller's lump payments, with their latest sale's ``day``.

    Candidates are subsets of ``batch_span`` consecutive sales, and contiguous runs of any length
    that end on a day's last sale. The cost scales with sales plus payments, not their product.
    """
    long_runs = _find_day_end_runs(lump_payments, sales, max_delay_days).filter(
        f"last - first >= {batch_span}"
    )
    return _find_neighbour_combinations(
        lump_payments, sales, max_delay_days, batch_span
    ).unionByName(long_runs)


def with_false_match_probability(
    matches: DataFrame, sales: DataFrame, max_delay_days: int, batch_span: int
) -> DataFrame:
    """Add ``chance_of_luck``, the estimated probability that a match is a false positive.

    This is the probability that some batch in the delay window, with no more gaps than the matched
    batch, sums to a given amount by chance.
    """
    batches_per_sale = [
        *accumulate(math.comb(batch_span - 1, n) for n in range(1, batch_span))
    ]
    with_sale_counts = lookup_join(
        matches, _compute_daily_running_totals(sales), "seller_id", spread_by="position"
    ).withColumn(
        "timely_sales",
        F.aggregate(
            filter_within_delay("days", max_delay_days),
            F.lit(0.0),
            lambda acc, day: acc + day.sales,
        ),
    )
    num_trials = F.col("timely_sales") * F.get(
        F.lit(batches_per_sale), F.expr("int(sales_skipped)")
    )
    return with_sale_counts.select(
        *matches.columns,
        (-F.expm1(-num_trials / F.col("paise"))).alias("chance_of_luck"),
    )


def _build_daily_amount_masks(
    lump_payments: DataFrame, max_delay_days: int
) -> DataFrame:
    """Build a bitmask per seller and day of the lump amounts whose delay window covers that day."""
    by_seller_day = lump_payments.withColumn(
        "day", explode_delay_window(max_delay_days)
    ).groupBy("seller_id", "day")
    return by_seller_day.agg(F.expr(f"bit_or({_AMOUNT_BITMASK}) AS marks"))


def _find_neighbour_combinations(
    lump_payments: DataFrame, sales: DataFrame, max_delay_days: int, batch_span: int
) -> DataFrame:
    """Find subsets of ``batch_span`` consecutive sales that sum to a lump payment.

    The daily amount bitmasks prune most subsets before the shuffle.
    """
    lags = range(batch_span)
    lagged_amounts = (
        sales.withColumn("back", F.explode(F.lit(list(lags))))
        .groupBy("seller_id", F.expr("position + back AS last"))
        .agg(
            F.max("transaction_date").alias("day"),
            *(
                F.expr(f"max(if(back = {lag}, paise, NULL)) AS paise_{lag}")
                for lag in lags
            ),
        )
    )
    daily_masks = materialize(
        _build_daily_amount_masks(lump_payments, max_delay_days), "lump-days"
    )
    # Bit n of `picks` selects the sale at lag n. Selecting a missing sale makes the sum null.
    subset_masks = F.expr(f"explode(sequence(3, {2**batch_span - 1}, 2))")
    subset_sum = F.expr(
        " + ".join(f"if(bit_get(picks, {lag}) = 1, paise_{lag}, 0)" for lag in lags)
    )
    candidates = (
        lookup_join(lagged_amounts, daily_masks, ["seller_id", "day"], spread_by="last")
        .withColumn("picks", subset_masks)
        .withColumn("paise", subset_sum)
        .filter(f"marks & {_AMOUNT_BITMASK} != 0")
    )
    candidates = materialize(
        candidates.select(*AMOUNT_KEYS, "day", "last", "picks"), "choices"
    )
    return (
        lookup_join(
            candidates,
            lump_payments.select(*AMOUNT_KEYS).distinct(),
            AMOUNT_KEYS,
            spread_by="last",
            how="left_semi",
        )
        .withColumn("width", F.length(F.bin("picks")))
        .selectExpr(
            *AMOUNT_KEYS,
            "day",
            "last - width + 1 AS first",
            "last",
            "shiftleft(1, width) - 1 - picks AS gaps",
        )
    )


def _compute_daily_running_totals(sales: DataFrame) -> DataFrame:
    """Collect each seller's daily sale count, last position and running total into ``days``."""
    daily_totals = sales.groupBy(
        "seller_id", F.col("transaction_date").alias("day")
    ).agg(
        F.count("*").alias("sales"),
        F.max("position").alias("last"),
        F.max("through").alias("through"),
    )
    days_array = F.expr("collect_list(struct(day, sales, last, through)) AS days")
    return daily_totals.groupBy("seller_id").agg(days_array)


def _find_day_end_runs(
    lump_payments: DataFrame, sales: DataFrame, max_delay_days: int
) -> DataFrame:
    """Find contiguous runs of sales that end on a day's last sale and sum to a lump payment.

    Uses prefix sums: a run starts where the running total equals the day-end total minus the
    payment amount.
    """
    run_starts = sales.selectExpr(
        "seller_id", "through - net_payout AS start", "position AS first"
    )
    return (
        lookup_join(
            lump_payments,
            _compute_daily_running_totals(sales),
            "seller_id",
            spread_by="payment_id",
        )
        .select(*AMOUNT_KEYS, F.inline(filter_within_delay("days", max_delay_days)))
        .withColumn("start", F.expr("through - paise * 0.01"))
        .distinct()
        .join(run_starts, ["seller_id", "start"])
        .selectExpr(*AMOUNT_KEYS, "day", "first", "last", "0 AS gaps")
    )


def select_best_batches(
    lump_payments: DataFrame, batches: DataFrame, max_delay_days: int
) -> DataFrame:
    """Select a batch with the fewest gaps within each lump payment's delay window.

    ``fits`` is the number of batches in the window that tie for the fewest gaps.
    """
    candidates_by_amount = (
        batches.groupBy(*AMOUNT_KEYS, "day", F.bit_count("gaps").alias("skipped"))
        .agg(
            F.count("*").alias("ties"),
            F.expr("min(struct(first, last, gaps)) AS batch"),
        )
        .groupBy(*AMOUNT_KEYS)
        .agg(F.expr("collect_list(struct(skipped, day, ties, batch)) AS options"))
    )
    tie_counts_sql = "filter(options, option -> option.skipped = best.skipped).ties"
    match_count_sql = (
        f"coalesce(aggregate({tie_counts_sql}, 0L, (a, b) -> a + b), 0) AS fits"
    )
    return (
        lookup_join(
            lump_payments,
            candidates_by_amount,
            AMOUNT_KEYS,
            spread_by="payment_id",
            how="left",
        )
        .withColumn("options", filter_within_delay("options", max_delay_days))
        .withColumn("best", F.array_min("options"))
        .selectExpr(*lump_payments.columns, match_count_sql, "best.batch.*")
    )


def positions(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per sale, going through buckets to keep arrays small."""
    bucket_start_sql = f"stretch * {_POSITIONS_PER_BUCKET}"
    bucket_size = _POSITIONS_PER_BUCKET
    positions_sql = f"sequence(greatest(first, {bucket_start_sql}), least(last, {bucket_start_sql} + {bucket_size - 1}))"
    exploded = _explode_position_buckets(batches).withColumn(
        "position", F.expr(f"explode({positions_sql})")
    )
    return exploded.filter(_INCLUDES_POSITION).drop("stretch")


def exclude_overlapping_batches(
    batches: DataFrame, matched_positions: DataFrame
) -> DataFrame:
    """Drop batches that include any of ``matched_positions``, comparing batches as intervals."""
    bucket = F.expr(f"position div {_POSITIONS_PER_BUCKET} AS stretch")
    matched_positions = matched_positions.groupBy("seller_id", bucket).agg(
        F.collect_list("position").alias("taken")
    )
    candidates = lookup_join(
        _explode_position_buckets(batches),
        matched_positions,
        ["seller_id", "stretch"],
        spread_by="first",
    )
    overlaps_sql = f"exists(taken, position -> position BETWEEN first AND last AND {_INCLUDES_POSITION})"
    return batches.join(candidates.filter(overlaps_sql), list(BATCH_KEYS), "left_anti")


def _explode_position_buckets(batches: DataFrame) -> DataFrame:
    bucket_bounds = (
        f"{bound} div {_POSITIONS_PER_BUCKET}" for bound in ("first", "last")
    )
    return batches.withColumn(
        "stretch", F.explode(F.sequence(*map(F.expr, bucket_bounds)))
    )
