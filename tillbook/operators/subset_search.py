"""Exact subset-sum search that matches a lump-sum payment to a seller's open sales.

Adding sales can only add matches, so a payment that is ambiguous for some of its candidate sales
is ambiguous for all of them. Each seller's prices are therefore paginated in ascending order, and
further pages are searched only while a payment is unresolved and the prices do not exceed its
amount. For high-volume sellers, payments prove ambiguous long before all sales have been searched.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, get_shuffle_partitions
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.operators.subset_sums import MULTIPLE_MATCHES, CandidatePrice, find_subset
from tillbook.sources.scratch import materialize

PRICES_PER_PAGE = 256

_PAGE_GROWTH_FACTOR = 8
_PAYMENTS_PER_TASK = 50


def search_subsets(
    lumps: DataFrame, sales: DataFrame, max_delay_days: int
) -> DataFrame:
    """Add the match count ``fits`` (0, 1 or ``MULTIPLE_MATCHES``) to each payment.

    ``used`` and ``chance_of_luck`` are also added, and are populated for unique matches.

    Args:
        lumps: Lump-sum payments with ``payment_id``, ``seller_id``, ``paid_at`` and ``paise``.
        sales: Sales with ``seller_id``, ``transaction_date``, ``position`` and ``paise``.
    """
    sales = lookup_join(
        sales, lumps.select("seller_id").distinct(), "seller_id", spread_by="position"
    )
    pages = materialize(_build_price_pages(sales), "price-pages")
    unresolved, num_pages, resolved_dfs = lumps, 1, []
    while True:
        matches = _run_subset_search(
            _get_candidate_prices(unresolved, pages, num_pages, max_delay_days)
        )
        results = unresolved.join(matches, "payment_id", "left").fillna(
            {"fits": 0, "saw_all": True}
        )
        results = materialize(results, "subsets")
        is_final = F.col("saw_all") | (F.col("fits") == MULTIPLE_MATCHES)
        resolved_dfs.append(results.filter(is_final).drop("saw_all"))
        unresolved = results.filter(~is_final).select(*lumps.columns)
        num_pages = num_pages * _PAGE_GROWTH_FACTOR
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)


def expand_unique_matches(
    search_results: DataFrame, sales: DataFrame, max_delay_days: int
) -> DataFrame:
    """Explode each uniquely matched payment into one row per matched sale ``position``."""
    matched_prices = (
        search_results.filter("fits = 1")
        .drop("paise")
        .selectExpr("*", "inline(used) (paise, recent)")
    )
    age_days = _age_in_days("transaction_date")
    return matched_prices.join(sales, ["seller_id", "paise"]).filter(
        (age_days >= 0) & (F.col("recent") == (age_days <= max_delay_days))
    )


def _age_in_days(day: str) -> Column:
    return F.datediff(F.to_date("paid_at"), day)


def _build_price_pages(sales: DataFrame) -> DataFrame:
    prices = sales.selectExpr("seller_id", "paise AS price", "transaction_date AS day")
    prices = materialize(prices.groupBy(*prices.columns).count(), "prices")
    numbered = with_running_aggregates(
        prices, ["seller_id"], ["price", "day"], sums={"nth": F.lit(1)}
    )
    page = F.expr(f"(nth - 1) div {PRICES_PER_PAGE} AS page")
    entries = F.expr("collect_list(struct(price, day, count, nth)) AS entries")
    return numbered.groupBy("seller_id", page).agg(entries)


def _get_candidate_prices(
    lumps: DataFrame, pages: DataFrame, num_pages: int, max_delay_days: int
) -> DataFrame:
    """Count the eligible sales per payment and price within the first ``num_pages`` pages."""
    last_pages = pages.groupBy("seller_id").agg(F.max("page").alias("last_page"))
    payment_pages = lookup_join(lumps, last_pages, "seller_id", spread_by="payment_id")
    payment_pages = payment_pages.selectExpr(
        "*", f"explode(sequence(0, least(last_page, {num_pages - 1}))) AS page"
    )
    candidates = (
        lookup_join(payment_pages, pages, ["seller_id", "page"], spread_by="payment_id")
        .select("payment_id", "paid_at", "paise", F.inline("entries"))
        .filter("price <= paise")
        .groupBy(
            "payment_id",
            "paise",
            "price",
            (_age_in_days("day") <= max_delay_days).alias("is_recent"),
        )
        .agg(
            F.sum(F.when(_age_in_days("day") >= 0, F.col("count"))).alias("stock"),
            F.max(F.col("nth") == num_pages * PRICES_PER_PAGE).alias("is_last_shown"),
        )
    )
    # The data is small but CPU-heavy, so repartition to stop Spark coalescing it into one task.
    num_partitions = min(
        lumps.count() // _PAYMENTS_PER_TASK + 1, get_shuffle_partitions(lumps)
    )
    return candidates.repartition(num_partitions, "payment_id")


def _run_subset_search(candidates: DataFrame) -> DataFrame:
    used_type = pa.list_(pa.struct({"price": pa.int64(), "is_recent": pa.bool_()}))

    def match_payment(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        price_counts = zip(
            map(CandidatePrice, columns["price"], columns["is_recent"]),
            columns["stock"],
        )
        result = find_subset(
            columns["paise"][0],
            {candidate: count for candidate, count in price_counts if count},
        )
        return pa.table(
            {
                "payment_id": columns["payment_id"][:1],
                "saw_all": [not any(columns["is_last_shown"])],
                "fits": [result.fits],
                "used": pa.array(
                    [[candidate._asdict() for candidate in result.used]], used_type
                ),
                "chance_of_luck": pa.array([result.chance_of_luck], pa.float64()),
            }
        )

    return candidates.groupBy("payment_id").applyInArrow(
        match_payment,
        "payment_id long, saw_all boolean, fits long, "
        "used array<struct<price long, is_recent boolean>>, chance_of_luck double",
    )
