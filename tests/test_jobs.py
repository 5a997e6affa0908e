"""Test batch job outputs, rerun behaviour and recovery from interrupted runs."""

from pathlib import Path

import pytest

from tests.builders import (
    collect_multiset,
    collect_by_key,
    collect_values,
    raw_sale,
    sale,
    seller,
    update,
)
from tests.cross_check import assert_matches_sql
from tests.stops import stopped_on_publishing
from tillbook.operators.controls import DuplicateSellerError
from tillbook.operators.monthly import monthly_payout_summary
from tillbook.plans import exports, query_bank, register_upkeep
from tillbook.plans.ledger_build import build_ledger
from tillbook.plans.ledger_merge import merge_feed, store_ledger
from tillbook.plans.period_close import close_period
from tillbook.plans.reconciliation import run_reconciliation
from tillbook.queries import duckdb_sql
from tillbook.sources import schemas
from tillbook.sources.keyed import read_published
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.tables import DataFolder


@pytest.fixture
def sellers_at(tables):
    return tables.store(schemas.SELLERS, [seller("A"), seller("B", category="Toys")])


def published(spark, root, table):
    return read_published(OutputFolder(spark, root).current(), table)


def unordered_sql(query_name):
    return f"FROM ({duckdb_sql(query_name)})"


def test_build_writes_tables_csv_copies_and_rejected_sales(
    spark, tables, sellers_at, out
):
    feed_rows = [
        raw_sale("T1", is_flagged=True, discrepancy_amount=-200),
        raw_sale("T2"),
        raw_sale("T2", gmv=None, revision=2),
        raw_sale("T3", day=None),
    ]
    totals_df = build_ledger(
        spark, tables.store(schemas.FEED, feed_rows), sellers_at, out
    )
    assert collect_values(totals_df) == [(1, 2, 2, 1, "100.00", "100.00", "-110.00")]
    assert collect_by_key(
        published(spark, out, "rejected_sales"), "transaction_id", "reason"
    ) == {
        "T2": "missing_gmv",
        "T3": "missing_transaction_date",
    }
    for table in ("payout_ledger", "sellers"):
        assert collect_multiset(
            published(spark, out, f"{table}_csv")
        ) == collect_multiset(published(spark, out, table))


def test_rebuild_replaces_ledger_atomically(spark, tables, sellers_at, out):
    build_ledger(spark, tables.store(schemas.FEED, [raw_sale("T1")]), sellers_at, out)
    next_feed_path = tables.store(schemas.FEED, [raw_sale("T2", day="2025-02-01")])
    with stopped_on_publishing():
        build_ledger(spark, next_feed_path, sellers_at, out)
    assert collect_values(published(spark, out, "payout_ledger"), "transaction_id") == [
        "T1"
    ]
    build_ledger(spark, next_feed_path, sellers_at, out)
    assert collect_values(published(spark, out, "payout_ledger"), "transaction_id") == [
        "T2"
    ]
    assert collect_values(
        published(spark, out, "payout_ledger_csv"), "transaction_id"
    ) == ["T2"]


def test_build_fails_on_schema_mismatch(spark, sellers_at, out):
    with pytest.raises(schemas.SchemaMismatchError, match="gmv should be"):
        build_ledger(spark, sellers_at, sellers_at, out)
    assert not Path(out).exists()


def test_reconciliation_fails_on_duplicate_seller_before_writing(spark, tables, out):
    sellers_path = tables.store(
        schemas.SELLERS, [seller("A"), seller("A", tier="Silver")]
    )
    with pytest.raises(DuplicateSellerError, match="'A'"):
        run_reconciliation(
            spark, tables.store(schemas.LEDGER, [sale("T1")]), sellers_path, out
        )
    assert not Path(out).exists()


def test_report_sections_and_summaries_match_reference_sql(spark, awkward_dir, out):
    input_paths = DataFolder(spark, awkward_dir).locations("payout_ledger", "sellers")
    report = run_reconciliation(spark, *input_paths, out)
    queries_by_section = {
        "monthly_summary": "monthly_payout_summary",
        "discrepancies": "detect_discrepancies",
        "seller_reconciliation": "seller_reconciliation",
        "category_performance": "category_performance",
    }
    assert set(report.release.tables) == set(queries_by_section)
    for table, query_name in queries_by_section.items():
        assert_matches_sql(
            report.section(table), unordered_sql(query_name), awkward_dir
        )
    assert_matches_sql(
        report.amount_at_risk(), duckdb_sql("amount_at_risk"), awkward_dir
    )
    assert_matches_sql(
        report.risk_tiers(), duckdb_sql("risk_tier_breakdown"), awkward_dir
    )
    assert_matches_sql(
        report.category_digest(), duckdb_sql("category_digest"), awkward_dir
    )
    assert_matches_sql(report.alerts(), duckdb_sql("generate_alerts"), awkward_dir)


def test_reconciliation_logs_metrics_and_alerts(spark, tables, sellers_at, out, caplog):
    discrepant_sale = sale("T1", status="Discrepancy", discrepancy_amount=-420)
    with caplog.at_level("INFO", logger="tillbook"):
        run_reconciliation(
            spark, tables.store(schemas.LEDGER, [discrepant_sale]), sellers_at, out
        )
    assert caplog.messages == [
        "1 discrepancies put 420.00 at risk",
        "Sellers by risk tier: Low 1, Medium 0, High 0, Critical 0",
        "Category Books: gross value 100.00, refund rate 0.00%, 1 discrepancies",
        "HIGH alert, Large Discrepancy: 1 transactions with discrepancy > ₹400."
        " Immediate review required.",
    ]
    assert caplog.records[-1].levelname == "WARNING"


def test_digest_logs_one_line_per_category(spark, tables, out, caplog):
    names = [str(n) for n in range(130)]
    sellers_path = tables.store(
        schemas.SELLERS, [seller(name, category=name) for name in names]
    )
    ledger_path = tables.store(schemas.LEDGER, [sale(name, name) for name in names])
    with caplog.at_level("INFO", logger="tillbook"):
        run_reconciliation(spark, ledger_path, sellers_path, out)
    assert sum(message.startswith("Category ") for message in caplog.messages) == 130


def test_rerun_with_higher_threshold_replaces_report(spark, tables, sellers_at, out):
    discrepant_sale = sale("T1", status="Discrepancy", discrepancy_amount=420)
    ledger_path = tables.store(schemas.LEDGER, [discrepant_sale])
    first_report = run_reconciliation(spark, ledger_path, sellers_at, out, fmt="csv")
    assert collect_values(first_report.alerts(), "type") == ["Large Discrepancy"]
    second_report = run_reconciliation(
        spark, ledger_path, sellers_at, out, threshold=450, fmt="csv"
    )
    assert second_report.alerts().isEmpty()
    assert published(spark, out, "discrepancies").isEmpty()


def test_period_close_resumes_after_completed_stage_and_detects_new_input(
    spark, tables, sellers_at, out
):
    feed_path = tables.store(schemas.FEED, [raw_sale("T1")])

    def get_release_numbers():
        return [
            OutputFolder(spark, f"{out}/{stage}").current().number
            for stage in ("books", "report")
        ]

    with stopped_on_publishing("report"):
        close_period(spark, feed_path, sellers_at, out)
    assert get_release_numbers() == [1, 0]
    for _ in range(2):
        report = close_period(spark, feed_path, sellers_at, out)
        assert get_release_numbers() == [1, 1]
    assert collect_values(report.category_digest(), "category") == ["Books"]

    tables.store(schemas.FEED, [raw_sale("T2", "B", gmv=500)], into=feed_path)
    report = close_period(spark, feed_path, sellers_at, out)
    assert collect_values(report.category_digest(), "category") == ["Toys", "Books"]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tables, sellers_at, out
):
    existing_sales = [
        sale("STAYS", day="2024-09-01"),
        sale("REFUSED", day="2024-09-02"),
        sale("MOVES", day="2024-10-01"),
    ]
    feed_rows = [
        raw_sale("MOVES", day="2025-01-05", gmv=200),
        raw_sale("REFUSED", gmv=None),
        raw_sale("NEW", "B", day="2025-01-06"),
    ]
    feed_path = tables.store(schemas.FEED, feed_rows)
    store_ledger(spark, tables.store(schemas.LEDGER, existing_sales), out)
    with stopped_on_publishing():
        merge_feed(spark, feed_path, sellers_at, out)

    result = merge_feed(spark, feed_path, sellers_at, out)
    assert collect_by_key(
        result.ledger(), "transaction_id", "month", "net_payout", "merge_action"
    ) == {
        "STAYS": ("2024-09", "90.00", "kept"),
        "REFUSED": ("2024-09", "90.00", "kept"),
        "MOVES": ("2025-01", "180.00", "updated"),
        "NEW": ("2025-01", "90.00", "inserted"),
    }
    assert collect_values(
        result.restatement(), "month", "transactions_after", "payout_change"
    ) == [
        ("2024-09", 2, "0.00"),
        ("2024-10", 0, "-90.00"),
        ("2025-01", 2, "270.00"),
    ]
    partitions_before, partitions_after = (
        set(release.parts("payout_ledger")) for release in (result.before, result.after)
    )
    (unchanged_partition,) = partitions_before & partitions_after
    assert unchanged_partition.endswith("month=2024-09")

    output_tables = ("payout_ledger", "monthly_summary", "rejected_sales")
    rows_before_rerun = [
        collect_multiset(published(spark, out, table)) for table in output_tables
    ]
    merge_feed(spark, feed_path, sellers_at, out)
    assert [
        collect_multiset(published(spark, out, table)) for table in output_tables
    ] == rows_before_rerun
    assert rows_before_rerun[1] == collect_multiset(
        monthly_payout_summary(published(spark, out, "payout_ledger"))
    )
    assert collect_values(
        published(spark, out, "rejected_sales"), "transaction_id"
    ) == ["REFUSED"]


def test_merge_can_run_after_build(spark, tables, sellers_at, out):
    first_batch = [raw_sale("T1"), raw_sale("BAD1", gmv=None)]
    second_batch = [raw_sale("T2", day="2025-02-01"), raw_sale("BAD2", gmv=None)]
    build_ledger(spark, tables.store(schemas.FEED, first_batch), sellers_at, out)
    result = merge_feed(
        spark, tables.store(schemas.FEED, second_batch), f"{out}/sellers", out
    )
    summary_df = published(spark, out, "monthly_summary")
    assert collect_by_key(summary_df, "month", "total_transactions") == {
        "2025-01": 1,
        "2025-02": 1,
    }
    assert published(spark, out, "rejected_sales").count() == 2
    assert "payout_ledger_csv" not in result.after
    assert "control_totals" not in result.after


def test_stale_feed_does_not_overwrite_newer_revision(spark, tables, sellers_at, out):
    def write_feed(**revisions):
        rows = [
            raw_sale(sale_id, gmv=n, revision=n) for sale_id, n in revisions.items()
        ]
        return tables.store(schemas.FEED, rows)

    build_ledger(spark, write_feed(BUILT=3, RISES=1), sellers_at, out)
    merge_feed(spark, write_feed(MERGED=2), sellers_at, out)
    result = merge_feed(spark, write_feed(BUILT=2, MERGED=1, RISES=2), sellers_at, out)
    assert collect_by_key(result.ledger(), "transaction_id", "gmv", "merge_action") == {
        "BUILT": ("3.00", "kept"),
        "MERGED": ("2.00", "kept"),
        "RISES": ("2.00", "updated"),
    }


def test_late_updates_do_not_overwrite_newer_values_or_restore_deleted_sellers(
    spark, tables, sellers_at, out
):
    newer_updates = [
        update(5, "A", "2025-03-01", tier="Platinum"),
        update(6, "B", "2025-03-01", "delete"),
    ]
    older_updates = [
        update(4, "A", "2025-03-01", tier="Bronze"),
        update(9, "B", "2025-02-01"),
        update(2, "C", "2025-02-01", tier=None),
    ]
    register_upkeep.store_register(spark, sellers_at, out)
    with stopped_on_publishing():
        register_upkeep.apply_updates(
            spark, tables.store(schemas.SELLER_UPDATES, newer_updates), out
        )
    for batch in (newer_updates, older_updates, older_updates):
        updates_path = tables.store(schemas.SELLER_UPDATES, batch)
        sellers_df = register_upkeep.apply_updates(spark, updates_path, out)
    assert collect_by_key(sellers_df, "seller_id", "tier") == {
        "A": "Platinum",
        "C": None,
    }
    assert published(spark, out, "sellers").count() == 2


def test_standard_queries_match_reference_sql(spark, awkward_dir, out):
    input_paths = DataFolder(spark, awkward_dir).locations("payout_ledger", "sellers")
    query_bank.run_query_bank(spark, *input_paths, out)
    for name in query_bank.STANDARD_QUERIES:
        query_name = (
            "monthly_payout_tracking" if name == "monthly_payout_summary" else name
        )
        assert_matches_sql(
            published(spark, out, name), unordered_sql(query_name), awkward_dir
        )


def test_ad_hoc_sql_binds_named_parameters(tables):
    ledger_df = tables.ledger(sale("T1", "A"), sale("T2", "O'Neil"))
    sellers_df = tables.sellers(seller("A"), seller("O'Neil"))
    sql = """SELECT transaction_id FROM transactions JOIN sellers USING (seller_id)
              WHERE seller_id = :who"""
    assert collect_values(
        query_bank.run_sql(ledger_df, sellers_df, sql, {"who": "O'Neil"})
    ) == [("T2",)]


def test_dashboard_exports_match_their_views(spark, sample_data, out):
    data_dir = sample_data / "sf0.001"
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    exports_by_view = exports.export_dashboard(spark, *input_paths, out)
    assert len(exports_by_view) == 9
    for view, export_df in exports_by_view.items():
        blank_as_null = "REPLACE (nullif(seller_name, '') AS seller_name)"
        columns = f"* {blank_as_null}" if "seller_name" in export_df.columns else "*"
        assert_matches_sql(
            export_df, f"SELECT {columns} {unordered_sql(view)}", data_dir
        )
