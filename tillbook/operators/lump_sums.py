"""Match each unreferenced payment to the open sales it covered.

With a few dozen sales, some subset sums to almost any amount, so the matching strategies run from
strongest evidence to weakest:

1. ``narration``: the payee's open sales referenced in the payment narration. Any remaining amount
   is passed to the later strategies like any other payment.
2. ``amount``: a single sale with exactly that amount (``direct_matches``).
3. ``batch``: consecutive open sales paid together, possibly with a few skipped. Such a match is
   unlikely to be coincidental, even for the highest-volume seller (``lump_batches``).
4. ``subset``: any other subset of the remaining open sales, if it is unique (``subset_search``).

All other payments are left unmatched; ``allocate_oldest_first`` allocates those by rule.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.operators.bank import deduplicate_payments
from tillbook.operators.direct_matches import match_by_narration, match_by_amount
from tillbook.operators.lump_batches import (
    select_best_batches,
    find_candidate_batches,
    positions,
    exclude_overlapping_batches,
    with_false_match_probability,
)
from tillbook.operators.subset_search import expand_unique_matches, search_subsets
from tillbook.operators.unreferenced import open_sales, filter_unreferenced_payments
from tillbook.sources.scratch import materialize, materialize_all

_PAYMENT_COLUMNS = ("payment_id", "seller_id", "paid_at", "paise")
_SALE_KEYS = ["seller_id", "position"]


def decompose_lump_sums(
    ledger: DataFrame,
    payments: DataFrame,
    max_delay_days: int = 30,
    batch_span: int = 8,
) -> DataFrame:
    """Reconcile every successful, positive payment without a sale id, using each sale at most once.

    A matched payment has one row per sale; its ``finding`` is ``single_sale`` or, for a lump sum,
    ``explained``. ``evidence`` is the matching strategy, ``sales_skipped`` the number of open sales
    skipped within a batch or subset, and ``chance_of_luck`` the probability that the search would
    also match an arbitrary amount. An unmatched payment has one row with null sale columns:
    ``unexplained`` if no subset of the remaining open sales matches it, and ``ambiguous`` if
    several do, or its only match conflicts with another payment's.

    Except for narration matches, no sale may be later than the payment, and the latest sale must be
    at most ``max_delay_days`` before it. Matches within ``batch_span`` consecutive open sales are
    preferred to scattered ones; every match is found regardless of the span.
    """
    if not 2 <= batch_span <= 16:
        raise ValueError("batch_span must be from 2 to 16")
    unreferenced = filter_unreferenced_payments(payments).filter("paid_amount > 0")
    unreferenced = deduplicate_payments(
        unreferenced, "seller_id", "paid_at", "paid_amount", "narration"
    )
    unreferenced, unpaid_sales = materialize_all(
        lost=_with_paise(unreferenced, "paid_amount"),
        unpaid=_with_paise(open_sales(ledger, payments), "net_payout"),
    )
    direct_matches, lump_sums, remaining_sales = _match_directly(
        unreferenced, unpaid_sales, max_delay_days
    )
    sales = _with_position_and_running_total(remaining_sales, lump_sums)
    sum_matches, unmatched = _match_by_sum(lump_sums, sales, max_delay_days, batch_span)

    matches = direct_matches.unionByName(sum_matches, allowMissingColumns=True)
    matches = materialize(matches.join(unmatched, "payment_id", "left_anti"), "matches")
    findings = (
        matches.groupBy("payment_id")
        .agg(F.count("*").alias("sales_covered"))
        .withColumn(
            "finding", F.expr("if(sales_covered = 1, 'single_sale', 'explained')")
        )
        .unionByName(unmatched, allowMissingColumns=True)
    )
    matched_sales = matches.join(
        unpaid_sales.drop("seller_id", "paise"), "transaction_id"
    )
    return (
        unreferenced.join(findings, "payment_id")
        .join(matched_sales, "payment_id", "left")
        .select(
            *("payment_id", "seller_id", "paid_at", "paid_amount", "finding"),
            *("transaction_id", "transaction_date", "net_payout"),
            *("sales_covered", "sales_skipped", "evidence", "chance_of_luck"),
        )
    )


def _match_directly(
    payments: DataFrame, unpaid_sales: DataFrame, max_delay_days: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the narration and amount matches, the residual payments and the remaining sales."""
    narration_matches = materialize(match_by_narration(payments, unpaid_sales), "named")
    residuals = payments.join(
        narration_matches.select("payment_id", "named_paise").distinct(),
        "payment_id",
        "left",
    )
    residuals = residuals.withColumn(
        "paise", F.expr("paise - coalesce(named_paise, 0)")
    ).filter("paise > 0")
    residuals, unpaid_sales = materialize_all(
        rest=residuals.select(*_PAYMENT_COLUMNS),
        unpaid=unpaid_sales.join(narration_matches, "transaction_id", "left_anti"),
    )
    amount_matches = materialize(
        match_by_amount(residuals, unpaid_sales, max_delay_days), "priced"
    )
    return (
        _with_evidence("narration", narration_matches.drop("named_paise")).unionByName(
            _with_evidence("amount", amount_matches)
        ),
        materialize(residuals.join(amount_matches, "payment_id", "left_anti"), "lumps"),
        unpaid_sales.join(amount_matches, "transaction_id", "left_anti"),
    )


def _with_position_and_running_total(
    sales: DataFrame, lump_sums: DataFrame
) -> DataFrame:
    """Filter to sellers with lump sums, adding ``position`` and the running total ``through``."""
    sellers = lump_sums.select("seller_id").distinct()
    sales = lookup_join(
        sales, sellers, "seller_id", spread_by="transaction_id", how="left_semi"
    )
    numbered_sales = with_running_aggregates(
        materialize(sales, "open-sales"),
        group_by=["seller_id"],
        order_by=["transaction_date", "transaction_id"],
        sums={"position": F.lit(1), "through": F.col("net_payout")},
    )
    return materialize(numbered_sales, "numbered-sales")


def _match_by_sum(
    lump_sums: DataFrame, sales: DataFrame, max_delay_days: int, batch_span: int
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and subset matches, and the ``finding`` of each unmatched payment."""
    batches = materialize(
        find_candidate_batches(lump_sums, sales, max_delay_days, batch_span), "batches"
    )
    batch_matches, unresolved = _assign_batches(lump_sums, batches, max_delay_days)

    remaining_sales = sales.join(batch_matches, _SALE_KEYS, "left_anti")
    payments_to_search = unresolved.filter("fits = 0").select(*_PAYMENT_COLUMNS)
    search_results = search_subsets(payments_to_search, remaining_sales, max_delay_days)
    subset_sales = materialize(
        expand_unique_matches(search_results, remaining_sales, max_delay_days), "chosen"
    )

    batch_matches = with_false_match_probability(
        batch_matches, sales, max_delay_days, batch_span
    )
    matches = _with_evidence("batch", batch_matches).unionByName(
        _with_evidence(
            "subset", _resolve_match_conflicts(_to_candidate_matches(subset_sales))
        )
    )
    matches = matches.join(sales.select(*_SALE_KEYS, "transaction_id"), _SALE_KEYS)
    columns = (
        "payment_id",
        "transaction_id",
        "evidence",
        "sales_skipped",
        "chance_of_luck",
    )
    matches = materialize(matches.select(*columns), "summed")
    unmatched = (
        search_results.join(matches, "payment_id", "left_anti")
        .unionByName(unresolved.filter("fits > 0"), allowMissingColumns=True)
        .selectExpr("payment_id", "if(fits > 0, 'ambiguous', 'unexplained') AS finding")
    )
    return matches, unmatched


def _with_evidence(evidence: str, matches: DataFrame) -> DataFrame:
    return matches.withColumn("evidence", F.lit(evidence))


def _with_paise(df: DataFrame, amount_col: str) -> DataFrame:
    return df.withColumn("paise", (F.col(amount_col) * 100).cast("bigint"))


def _assign_batches(
    lump_sums: DataFrame, batches: DataFrame, max_delay_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the batch matches, and the unresolved payments with their candidate count (``fits``).

    Assigning one payment can leave another with a single candidate batch, so this iterates until no
    more payments can be assigned.
    """
    matches_by_iteration = []
    while True:
        candidates = positions(
            select_best_batches(lump_sums, batches, max_delay_days).filter("fits = 1")
        ).selectExpr(
            *_PAYMENT_COLUMNS,
            "position",
            "last - first + 1 - bit_count(gaps) AS sales_covered",
            "bit_count(gaps) AS sales_skipped",
        )
        assigned = materialize(_resolve_match_conflicts(candidates), "won")
        matches_by_iteration.append(assigned)
        if assigned.isEmpty():
            break
        batches, lump_sums = materialize_all(
            batches=exclude_overlapping_batches(batches, assigned),
            lumps=lump_sums.join(
                assigned.select("payment_id").distinct(), "payment_id", "left_anti"
            ),
        )
        if batches.isEmpty():
            break
    unresolved = materialize(
        select_best_batches(lump_sums, batches, max_delay_days), "undecided"
    )
    return reduce(DataFrame.unionByName, matches_by_iteration), unresolved


def _to_candidate_matches(subset_sales: DataFrame) -> DataFrame:
    subset_stats = subset_sales.groupBy("payment_id").agg(
        F.count("*").alias("sales_covered"),
        F.expr("max(position) - min(position) + 1 - count(*) AS sales_skipped"),
    )
    return subset_sales.select(*_PAYMENT_COLUMNS, "position", "chance_of_luck").join(
        subset_stats, "payment_id"
    )


def _resolve_match_conflicts(candidates: DataFrame) -> DataFrame:
    """Keep the candidate matches of payments that rank first for all of their sales.

    Payments matching the same sale are ranked by fewest skipped sales, then by earliest payment.
    """
    priority = F.struct("sales_skipped", "paid_at", "payment_id", "sales_covered")
    accepted_payments = (
        candidates.groupBy(*_SALE_KEYS)
        .agg(F.min(priority).alias("best"))
        .groupBy("best.payment_id", "best.sales_covered")
        .count()
        .filter("count = sales_covered")
    )
    return candidates.join(accepted_payments, "payment_id", "left_semi")
