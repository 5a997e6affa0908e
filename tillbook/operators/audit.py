"""Audit controls for the feed and ledger: data quality, rule violations, duplicates and sampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.distributed.repeats import find_duplicate_candidates
from tillbook.functions import settlement as rules
from tillbook.functions.dates import month_key
from tillbook.functions.money import TOTAL_TYPE, total
from tillbook.operators.totals import registered, totals_by, with_seller_profile
from tillbook.policy import (
    DEFAULT_POLICY,
    DISCREPANCY,
    ON_HOLD,
    PAYMENT_METHODS,
    PENDING,
    PROCESSED,
    Policy,
)
from tillbook.sources.scratch import materialize


def summarize_feed_quality(
    feed: DataFrame, sellers: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Return daily counts of delivered rows, duplicates, and superseded or invalid revisions."""
    quality_checks = {
        "unsettleable": rules.rejection_reason().isNotNull(),
        "unknown_seller": F.isnull("registered"),
        "bad_amount": F.expr("gmv < 0 OR refund_amount > gmv"),
        "bad_method": ~F.col("payment_method").isin(*PAYMENT_METHODS).eqNullSafe(True),
        "flag_mismatch": F.expr(
            "(is_flagged IS TRUE) != (coalesce(discrepancy_amount, 0) != 0)"
        ),
        "late": F.datediff("sent_date", "transaction_date") > late_after_days,
    }
    revisions = (
        with_seller_profile(feed, registered(sellers), "registered", how="left")
        .withColumn("sent_date", F.to_date("sent_at"))
        .withColumns(quality_checks)
        .groupBy("transaction_id", "revision", "sent_date", *quality_checks)
        .agg(F.count("*").alias("deliveries"))
    )
    # Each sale has exactly one latest revision; all other revisions sent on a day are superseded.
    latest_revisions = feed.groupBy("transaction_id").agg(
        F.max_by(F.to_date("sent_at"), "revision").alias("sent_date"),
        F.lit(True).alias("is_last"),
    )
    return (
        revisions.unionByName(latest_revisions, allowMissingColumns=True)
        .groupBy("sent_date")
        .agg(
            F.expr("sum(deliveries) AS delivered"),
            F.expr("sum(deliveries - 1) AS copies"),
            F.expr("count(deliveries) - count(is_last) AS superseded"),
            *(F.count_if(check).alias(check) for check in quality_checks),
        )
    )


def find_rule_violations(
    ledger: DataFrame, sellers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per booked sale and violated settlement rule.

    Each rule is evaluated against the stored values, so a manual edit produces one violation and
    does not cascade to downstream rules. ``difference`` is stored minus expected, and is set only
    for the commission and net payout rules.
    """
    status = F.col("status")
    is_valid_status = (
        F.when(F.col("net_payout") < 0, status == ON_HOLD)
        .when(F.col("discrepancy_amount") != 0, status == DISCREPANCY)
        .otherwise(status.isin(PROCESSED, PENDING, DISCREPANCY))
    )
    expected_commission = rules.commission_amount("gmv", "commission_rate")
    commission_diff = F.col("commission_amount") - expected_commission
    payout_diff = F.col("net_payout") - rules.net_payout()

    def build_result(is_violated: Column, difference: Column | None = None) -> Column:
        return F.struct(
            is_violated.alias("broken"),
            F.lit(difference).cast(TOTAL_TYPE).alias("difference"),
        )

    rule_results = {
        "month": build_result(F.col("month") != month_key("transaction_date")),
        "rate": build_result(
            F.col("commission_rate") != rules.commission_rate("tier", policy)
        ),
        "commission": build_result(commission_diff != 0, commission_diff),
        "net_payout": build_result(payout_diff != 0, payout_diff),
        "status": build_result(~is_valid_status),
    }
    return (
        with_seller_profile(ledger, sellers, "tier", how="left")
        .withColumns(rule_results)
        .filter(" OR ".join(f"{rule}.broken" for rule in rule_results))
        .unpivot(
            ["transaction_id", "seller_id"], list(rule_results), "rule_name", "verdict"
        )
        .filter("verdict.broken")
        .select("transaction_id", "rule_name", "seller_id", "verdict.difference")
    )


def report_tie_out(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Reconcile monthly ledger payouts and errors with the seller and discrepancy reports.

    Those reports exclude unregistered sellers and filter by status, so their totals are lower than
    the monthly summary's. The payout and error breakdowns here each sum to the ledger total.
    """
    abs_error = F.abs("discrepancy_amount")
    status = F.col("status")
    seller_months = totals_by(
        ledger,
        "month",
        "seller_id",
        held=total(abs_error, where=status == ON_HOLD),
        other=total(abs_error, where=~status.isin(DISCREPANCY, ON_HOLD)),
    )
    is_registered = F.isnotnull("registered")
    return (
        seller_months.join(registered(sellers), "seller_id", "left")
        .groupBy("month")
        .agg(
            total("total_net_payout").alias("ledger_payout"),
            total("total_net_payout", where=is_registered).alias("known_payout"),
            total("total_net_payout", where=~is_registered).alias("unknown_payout"),
            F.expr("sum(if(registered, 0, transactions)) AS unknown_sales"),
            total(F.expr("discrepancy_value + held + other")).alias("error_total"),
            total("discrepancy_value", where=is_registered).alias("error_reported"),
            total("discrepancy_value", where=~is_registered).alias(
                "error_unknown_seller"
            ),
            total("held").alias("error_on_hold"),
            total("other").alias("error_other_status"),
        )
    )


def double_booked_sales(ledger: DataFrame) -> DataFrame:
    """Find duplicate sales by seller, date, GMV, shipping fee and payment method.

    Duplicates would be paid twice. The smallest ID in a group is treated as the original and each
    other sale references it, so a group of ``n`` yields ``n - 1`` rows rather than all pairs.
    """
    key_cols = (
        "seller_id",
        "transaction_date",
        "gmv",
        "shipping_fee",
        "payment_method",
    )
    join_key = F.struct(*key_cols).alias("look")
    sales = ledger.filter("seller_id IS NOT NULL AND gmv > 0")
    sales = sales.select("transaction_id", "net_payout", *key_cols)
    sales = materialize(
        find_duplicate_candidates(sales, key_cols, spread_by="transaction_id"),
        "suspects",
    )
    duplicate_groups = (
        sales.groupBy(*key_cols)
        .agg(
            F.min("transaction_id").alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
        .select(join_key, "original_id", "group_size")
    )
    matched_sales = lookup_join(
        sales.select("*", join_key),
        duplicate_groups,
        "look",
        spread_by="transaction_id",
    )
    return matched_sales.filter("transaction_id != original_id").select(
        "transaction_id",
        "original_id",
        "seller_id",
        "transaction_date",
        "gmv",
        "net_payout",
        "group_size",
    )


def monetary_unit_sample(
    ledger: DataFrame,
    interval: Decimal = Decimal(100_000),
    start: Decimal = Decimal(50_000),
) -> DataFrame:
    """Return a deterministic audit sample that selects payouts in proportion to their size.

    Positive payouts are accumulated in transaction ID order. A payout is selected if its range of
    the running total contains a sampling point: ``start``, ``start + interval`` and so on. ``hits``
    is the number of sampling points in that range.
    """
    if not 0 < start <= interval:
        raise ValueError("start must be above 0 and within the first interval")
    payouts = ledger.filter("net_payout > 0").select(
        "transaction_id", "seller_id", "net_payout"
    )
    cumulative_payouts = with_running_aggregates(
        payouts, [], ["transaction_id"], sums={"cumulative_payout": F.col("net_payout")}
    )

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function("div", amount + (interval - start), F.lit(interval))

    range_end = F.col("cumulative_payout")
    # Decimal division is slow, so first drop most rows with a conservative floating-point filter.
    scaled_end = (range_end.cast("double") - float(start)) / float(interval)
    scaled_payout = F.col("net_payout").cast("double") / float(interval)
    tolerance = (scaled_end + 2) * 1e-14
    return (
        cumulative_payouts.filter(
            F.floor(scaled_end + tolerance)
            > F.floor(scaled_end - scaled_payout - tolerance)
        )
        .withColumn("cumulative_payout", range_end.cast(TOTAL_TYPE))
        .withColumn(
            "hits",
            count_points_up_to(range_end)
            - count_points_up_to(range_end - F.col("net_payout")),
        )
        .filter("hits > 0")
    )
