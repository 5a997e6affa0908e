"""Tests for the streaming jobs: per-batch output, restart recovery and out-of-order data."""

from pathlib import Path

import pytest

from tests.builders import (
    collect_by_key,
    collect_values,
    payment,
    raw_sale,
    sale,
    seller,
)
from tests.stops import stopped_on_publishing
from tillbook.sources import schemas
from tillbook.sources.keyed import read_published
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.tables import read_table
from tillbook.streaming import (
    alerts,
    confirmations,
    daily_totals,
    flag_rates,
    seller_risk,
    settlement,
)
from tillbook.streaming.sources import read_stream, replay


class StreamInputDir:
    """Input directory for a file stream source that tests append files to."""

    def __init__(self, tables, schema):
        self.tables, self.schema = tables, schema
        self.folder = tables.store(schema, [])

    def after(self, *rows):
        """Append the rows, if any, and return a streaming DataFrame over the directory."""
        if rows:
            self.tables.store(self.schema, rows, into=self.folder)
        return read_stream(self.tables.spark, self.folder, self.schema)


@pytest.fixture
def sellers(tables):
    return tables.sellers(seller("A"), seller("B"))


@pytest.fixture
def feed(tables):
    return StreamInputDir(tables, schemas.FEED)


def test_streaming_ledger_keeps_highest_revision(spark, feed, sellers, out):
    def run_batch(*rows):
        settlement.start_settlement(feed.after(*rows), sellers, out).awaitTermination()
        ledger = read_table(spark, f"{out}/payout_ledger", schemas.LEDGER)
        return collect_by_key(ledger, "transaction_id", "gmv")

    invalid_revision = raw_sale("T2", gmv=None, revision=3)
    first_result = run_batch(raw_sale("T1", gmv=20, revision=2), raw_sale("T2"))
    assert first_result == {"T1": "20.00", "T2": "100.00"}
    assert run_batch(raw_sale("T1", day=None), invalid_revision) == {"T1": "20.00"}
    assert run_batch(raw_sale("T2", revision=2), invalid_revision) == {"T1": "20.00"}
    quarantined = read_published(OutputFolder(spark, out).current(), "rejected_sales")
    assert collect_by_key(quarantined, "transaction_id", "revision", "reason") == {
        "T1": (1, "missing_transaction_date"),
        "T2": (3, "missing_gmv"),
    }


@pytest.mark.parametrize("published", [False, True])
def test_correction_is_applied_exactly_once_after_failure(
    spark, feed, sellers, out, published
):
    def run_batch(*rows):
        daily_totals.start_daily_totals(
            feed.after(*rows), sellers, out
        ).awaitTermination()
        totals = daily_totals.read_daily_totals(spark, out)
        return collect_by_key(totals, "transaction_date", "transactions", "total_gmv")

    original = raw_sale("T1", day="2025-01-01")
    assert run_batch(original) == {"2025-01-01": (1, "100.00")}
    with stopped_on_publishing(published=published):
        run_batch(raw_sale("T1", day="2025-01-02", gmv=70, revision=2))
    assert run_batch(original, raw_sale("T2", day="2025-01-02")) == {
        "2025-01-02": (2, "170.00")
    }


def test_alerts_are_deduplicated_and_never_retracted(spark, feed, sellers, out):
    def run_batch(*rows):
        alerts.start_discrepancy_alerts(
            feed.after(*rows), sellers, out
        ).awaitTermination()
        return sorted(
            collect_values(alerts.read_alerts(spark, out), "transaction_id", "revision")
        )

    above_threshold = raw_sale("T1", is_flagged=True, discrepancy_amount="400.01")
    at_threshold = raw_sale("T2", is_flagged=True, discrepancy_amount=400)
    on_hold = raw_sale("T3", is_flagged=True, discrepancy_amount=-450)
    assert run_batch(above_threshold, above_threshold, at_threshold, on_hold) == [
        ("T1", 1)
    ]
    second_result = run_batch(
        above_threshold, raw_sale("T1", revision=2), above_threshold | {"revision": 3}
    )
    assert second_result == [("T1", 1), ("T1", 3)]


@pytest.mark.parametrize("published", [False, True])
def test_flag_rates_count_late_sales_but_not_duplicates_or_corrections(
    spark, feed, out, published
):
    def run_batch(*rows):
        flag_rates.start_flag_rates(feed.after(*rows), out).awaitTermination()

    flagged = raw_sale(
        "T1", sent_at="2025-01-02 00:00", is_flagged=True, payment_method=None
    )
    with stopped_on_publishing(published=published):
        run_batch(flagged, raw_sale("T9", sent_at="2025-06-01", revision=2))
    run_batch(
        flagged, raw_sale("T2", sent_at="2025-01-01 23:59:59", payment_method=None)
    )
    assert collect_by_key(
        flag_rates.read_flag_rates(spark, out), "window_start", "flagged_pct"
    ) == {
        "2025-01-01 00:00:00": "0.00",
        "2025-01-01 06:00:00": "50.00",
        "2025-01-01 12:00:00": "50.00",
        "2025-01-01 18:00:00": "50.00",
        "2025-01-02 00:00:00": "100.00",
    }


def test_late_sale_moves_watchlist_date_earlier(spark, tables, sellers, out):
    ledger = StreamInputDir(tables, schemas.LEDGER)

    def run_batch(*rows):
        seller_risk.start_seller_risk(
            ledger.after(*rows), sellers, out
        ).awaitTermination()
        scores = seller_risk.read_seller_risk(spark, out)
        return collect_by_key(scores, "seller_id", "risk_score", "watchlisted_on")

    def make_discrepancies(*days):
        return [
            sale(f"T{d}", day=f"2024-10-{d:02d}", status="Discrepancy") for d in days
        ]

    assert run_batch(*make_discrepancies(10, 12, 14), sale("OK", "B")) == {
        "A": (9, None),
        "B": (0, None),
    }
    with stopped_on_publishing(published=True):
        run_batch(*make_discrepancies(20, 25))
    assert run_batch()["A"] == (15, "2024-10-20")
    assert run_batch(*make_discrepancies(1, 2)) == {
        "A": (21, "2024-10-12"),
        "B": (0, None),
    }


def test_payment_arriving_before_its_sale_is_matched(spark, tables, out):
    ledger_input = StreamInputDir(tables, schemas.LEDGER)
    payments_input = StreamInputDir(tables, schemas.PAYMENTS)

    def run_batch(sales, payments):
        streams = ledger_input.after(*sales), payments_input.after(*payments)
        confirmations.start_payment_confirmation(*streams, out).awaitTermination()
        df = confirmations.read_confirmations(spark, out)
        return collect_by_key(df, "transaction_id", "paid_in_time", "confirmation")

    first_half = payment(1, "T1", 45, "2024-10-01 00:00")
    past_deadline = payment(2, "T1", 45, "2024-10-15 00:00")
    second_half = payment(3, "T1", 45, "2024-10-14 23:59:59.999999")
    assert run_batch([sale("T2")], [first_half, past_deadline]) == {
        "T2": ("0.00", "missing")
    }
    assert run_batch([sale("T1")], [first_half])["T1"] == ("45.00", "mismatch")
    with stopped_on_publishing():
        run_batch([], [second_half])
    assert run_batch([], []) == {
        "T1": ("90.00", "confirmed"),
        "T2": ("0.00", "missing"),
    }


def test_job_fails_when_output_exists_without_checkpoint(spark, feed, sellers, out):
    with OutputFolder(spark, out).publishing({"batch_id": 41}):
        pass
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        settlement.start_settlement(feed.after(), sellers, out)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_multiple_batches(spark, tables, files):
    folder = None
    for file_index in range(files):
        rows = [sale(f"T{file_index}-{n}") for n in range(60 // files)]
        folder = tables.store(schemas.LEDGER, rows, into=folder)
    batch_sizes = []
    writer = replay(spark, folder, schemas.LEDGER).writeStream.trigger(
        availableNow=True
    )
    writer = writer.option("checkpointLocation", str(tables.folder / "checkpoint"))
    writer.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    ).start().awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 60


def test_replay_adds_batches_to_limit_batch_size(spark, tables):
    folder, batch_sizes = None, []
    for file_index in range(6):
        folder = tables.store(schemas.LEDGER, [sale(f"T{file_index}")], into=folder)
    writer = replay(spark, folder, schemas.LEDGER, bytes_per_batch=1).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{folder}-checkpoint"
    )
    writer.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    ).start().awaitTermination()
    assert batch_sizes == [1] * 6


def test_state_store_uses_requested_partition_count(feed, out):
    sales = feed.after(raw_sale("T1"))
    flag_rates.start_flag_rates(sales, out, state_partitions=3).awaitTermination()
    assert sorted(
        path.name for path in Path(out).glob("checkpoint/state/0/[0-9]*")
    ) == [*"012"]


def test_starting_job_leaves_session_config_unchanged(spark, feed, out):
    before = dict(spark.conf.getAll)
    flag_rates.start_flag_rates(feed.after(), out).awaitTermination()
    assert dict(spark.conf.getAll) == before
