"""Test that jobs avoid unnecessary reads and shuffles, even with broadcast joins disabled."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import collect_by_key, payment, raw_sale, sale, seller
from tests.effort import measured
from tillbook.distributed import joins
from tillbook.operators.settlement import evaluate_sales, settle_ledger
from tillbook.plans.ledger_merge import store_ledger
from tillbook.plans.query_bank import run_query_bank
from tillbook.plans.reconciliation import run_reconciliation
from tillbook.sources import keyed, schemas
from tillbook.streaming import confirmations, daily_totals
from tillbook.streaming.sources import read_stream

NUM_ROWS = 40_000

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_late_payment_avoids_full_history_scan(spark, tables, out):
    ledger_path = tables.store(schemas.LEDGER, [sale(f"T{n}") for n in range(NUM_ROWS)])
    payments_path = tables.store(
        schemas.PAYMENTS, [payment(n, f"T{n}", 45) for n in range(NUM_ROWS)]
    )
    ledger_stream = read_stream(spark, ledger_path, schemas.LEDGER)
    payments_stream = read_stream(spark, payments_path, schemas.PAYMENTS)
    confirmations.start_payment_confirmation(
        ledger_stream, payments_stream, out
    ).awaitTermination()

    tables.store(schemas.PAYMENTS, [payment(-1, "T25000", 45)], into=payments_path)
    with measured(spark) as metrics:
        confirmations.start_payment_confirmation(
            ledger_stream, payments_stream, out
        ).awaitTermination()
    assert 0 < metrics.rows_read < 2 * NUM_ROWS / 10 and metrics.rows_shuffled < 100
    confirmed_df = confirmations.read_confirmations(spark, out).filter(
        "confirmation = 'confirmed'"
    )
    assert collect_by_key(confirmed_df, "transaction_id", "paid_in_time") == {
        "T25000": "90.00"
    }


@patch.object(keyed, "SMALL_TABLE_BYTES", 2**30)
@patch.object(joins, "SAMPLED_SHARE", 0.01)
def test_confirmation_shuffles_each_row_once_to_evaluate_and_once_to_write(
    spark, tables, out
):
    ledger_path = None
    payments_path = None
    duplicate_payment = payment(4999, "T4999", 90)
    for ids, max_shuffled in ((range(5000), 20_000), (range(5000, 10_000), 30_000)):
        sales = [sale(f"T{n:04}") for n in ids]
        payments = [payment(n, f"T{n:04}", 90) for n in ids]
        ledger_path = tables.store(schemas.LEDGER, sales, into=ledger_path)
        payments_path = tables.store(
            schemas.PAYMENTS, [*payments, duplicate_payment], into=payments_path
        )
        ledger_stream = read_stream(spark, ledger_path, schemas.LEDGER)
        payments_stream = read_stream(spark, payments_path, schemas.PAYMENTS)
        with measured(spark) as metrics:
            confirmations.start_payment_confirmation(
                ledger_stream, payments_stream, out
            ).awaitTermination()
        num_lookup_keys = ids.start
        assert metrics.rows_shuffled < max_shuffled + num_lookup_keys + 500
    confirmations_df = confirmations.read_confirmations(spark, out)
    assert dict(confirmations_df.groupBy("confirmation").count().collect()) == {
        "confirmed": 10_000
    }


def test_repeated_payments_are_deduplicated_before_shuffle(spark, tables, out):
    ledger_stream = read_stream(
        spark, tables.store(schemas.LEDGER, [sale("T1")]), schemas.LEDGER
    )
    payments_path = tables.store(schemas.PAYMENTS, [payment(1, "T1", 90)] * 5000)
    payments_stream = read_stream(spark, payments_path, schemas.PAYMENTS)
    with measured(spark) as metrics:
        confirmations.start_payment_confirmation(
            ledger_stream, payments_stream, out
        ).awaitTermination()
    assert metrics.rows_shuffled < 100
    assert (
        confirmations.read_confirmations(spark, out).first().confirmation == "confirmed"
    )


def test_correction_avoids_full_history_scan(spark, tables, out):
    feed_path = tables.store(
        schemas.FEED, [raw_sale(f"T{n}", gmv=1) for n in range(NUM_ROWS)]
    )
    feed_stream = read_stream(spark, feed_path, schemas.FEED)
    sellers_df = tables.sellers(seller("A"))
    daily_totals.start_daily_totals(feed_stream, sellers_df, out).awaitTermination()

    tables.store(schemas.FEED, [raw_sale("T25000", gmv=3, revision=2)], into=feed_path)
    with measured(spark) as metrics:
        daily_totals.start_daily_totals(feed_stream, sellers_df, out).awaitTermination()
    assert 0 < metrics.rows_read < NUM_ROWS / 10 and metrics.rows_shuffled < 100
    assert daily_totals.read_daily_totals(spark, out).first().total_gmv == NUM_ROWS + 2


def test_settlement_shuffles_each_sale_once_to_deduplicate_and_once_to_join_sellers(
    spark, tables
):
    feed_df = tables.feed(*(raw_sale(f"T{n}") for n in range(5000)))
    sellers_df = tables.sellers(seller("A"))
    with measured(spark) as metrics:
        assert len(settle_ledger(feed_df, sellers_df).collect()) == 5000
    assert 10_000 <= metrics.rows_shuffled < 10_100


@pytest.mark.parametrize("job", [run_query_bank, run_reconciliation])
def test_report_job_scans_ledger_twice(spark, tables, out, job):
    sales = [
        sale(f"T{n}", status="Processed" if n % 100 else "Discrepancy")
        for n in range(5000)
    ]
    input_paths = tables.store(schemas.LEDGER, sales), tables.store(
        schemas.SELLERS, [seller("A")]
    )
    with measured(spark) as metrics:
        job(spark, *input_paths, out)
    assert 10_000 <= metrics.rows_read < 11_000


def test_files_per_month_partition_do_not_grow_with_task_count(spark, tables, out):
    ledger_path = None
    for task in range(12):
        sales = [
            sale(f"T{task}-{month}", day=f"2024-{month}-01") for month in (10, 11, 12)
        ]
        ledger_path = tables.store(schemas.LEDGER, sales, into=ledger_path)
    store_ledger(spark, ledger_path, out)
    assert len(list(Path(out, "data", "payout_ledger").rglob("*.parquet"))) == 3


@pytest.mark.parametrize("knows_past_sales", [False, True])
def test_streaming_join_spreads_hot_seller_across_partitions(
    spark, tables, out, knows_past_sales
):
    feed_path = tables.store(schemas.FEED, [raw_sale(f"T{n}") for n in range(2000)])
    feed_stream = read_stream(spark, feed_path, schemas.FEED).dropDuplicates(
        ["transaction_id"]
    )
    past_sales_df = spark.read.parquet(feed_path) if knows_past_sales else None
    evaluated_stream = evaluate_sales(
        feed_stream, tables.sellers(seller("A")), keys_from=past_sales_df
    )
    writer = evaluated_stream.selectExpr(
        "spark_partition_id() AS task", "commission_rate"
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{out}-checkpoint"
    )
    writer.start(out).awaitTermination()
    partition_sizes = collect_by_key(
        spark.read.parquet(out).groupBy("task").count(), "task", "count"
    )
    assert sum(partition_sizes.values()) == 2000 and max(partition_sizes.values()) < 800
