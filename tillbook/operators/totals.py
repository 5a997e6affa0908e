"""Shared definitions of the additive measures used by all ledger reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.functions.money import TOTAL_TYPE, percent
from tillbook.policy import DISCREPANCY, ON_HOLD, PENDING

_COUNT_AGGS = {
    "transactions": "count(*)",
    "discrepancy_count": f"count_if(status = '{DISCREPANCY}')",
    "on_hold_count": f"count_if(status = '{ON_HOLD}')",
    "pending_count": f"count_if(status = '{PENDING}')",
}
_AMOUNT_AGGS = {
    "total_gmv": "sum(gmv)",
    "total_commission": "sum(commission_amount)",
    "total_refunds": "sum(refund_amount)",
    "total_net_payout": "sum(net_payout)",
    "discrepancy_value": (
        f"coalesce(sum(abs(discrepancy_amount)) FILTER (WHERE status = '{DISCREPANCY}'), 0)"
    ),
}
_BASE_AGGS = {
    **_COUNT_AGGS,
    **_AMOUNT_AGGS,
    # Upcast first, because the sum of a decimal(5,4) overflows at about a trillion sales.
    "summed_rates": "sum(cast(commission_rate AS decimal(8,4)))",
    "first_date": "min(transaction_date)",
    "last_date": "max(transaction_date)",
}
_ROLLUP_AGGS = {
    **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_AGGS},
    **{name: f"cast(sum({name}) AS {TOTAL_TYPE})" for name in _AMOUNT_AGGS},
    "summed_rates": "sum(summed_rates)",
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
}


def totals_by(sales: DataFrame, *keys: str | Column, **extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and compute all standard measures plus any ``extra_aggs``.

    Spark prunes the measures a report does not use, along with their input columns.
    ``sales`` is either the ledger or totals pre-aggregated from it at a finer grain; jobs with
    several reports roll up the latter so that the ledger is scanned only once.
    """
    measures = _ROLLUP_AGGS if set(_ROLLUP_AGGS) <= set(sales.columns) else _BASE_AGGS
    return sales.groupBy(*keys).agg(
        *(F.expr(f"{sql_expr} AS {name}") for name, sql_expr in measures.items()),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def seller_totals(
    ledger: DataFrame, sellers: DataFrame, *keys: str | Column, **extra_aggs: Column
) -> DataFrame:
    """Aggregate by seller and ``keys``, then join seller profiles, dropping unregistered sellers.

    Aggregating before the join avoids skew from high-volume sellers.
    """
    return totals_by(ledger, "seller_id", *keys, **extra_aggs).join(
        sellers, "seller_id"
    )


def with_seller_profile(
    sales: DataFrame,
    sellers: DataFrame,
    *columns: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join seller profile columns to each sale. ``how="left"`` keeps unregistered sellers' sales.

    If ``sales`` is expensive to compute, pass its stored source table as ``keys_from``.
    """
    profiles = sellers.select("seller_id", *columns)
    return lookup_join(
        sales,
        profiles,
        "seller_id",
        spread_by="transaction_id",
        how=how,
        keys_from=keys_from,
    )


def registered(sellers: DataFrame) -> DataFrame:
    """Return seller IDs with a ``registered`` flag, which an outer join leaves null if unmatched."""
    return sellers.selectExpr("seller_id", "true AS registered")


def mean_commission_pct() -> Column:
    """Return the mean commission rate as a percentage, not weighted by sale value."""
    return percent("summed_rates", "transactions")


def percent_of_total(measure: str) -> Column:
    """Return each row's percentage of the total. Uses a global window, so for small reports only."""
    return percent(measure, F.sum(measure).over(Window.partitionBy()))
