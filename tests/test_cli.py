"""End-to-end CLI tests, from CSV ingestion to report generation."""

import pytest

from tests.builders import collect_by_key, collect_values
from tillbook.cli import COMMANDS, main
from tillbook.sources import schemas
from tillbook.sources.keyed import read_published
from tillbook.sources.publishing import OutputFolder

INPUTS = {
    "feed": "raw_transactions",
    "ledger": "payout_ledger",
    "sellers": "sellers",
    "updates": "seller_updates",
    "payments": "bank_payments",
}


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name}",
            *(value if isinstance(value, list) else [str(value)]),
        ]
    main(arguments)


def published(spark, root, table):
    return read_published(OutputFolder(spark, str(root)).current(), table)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_csv_load_to_quarterly_report(spark, tmp_path, capsys):
    # Synthetic input files; the last ledger line is intentionally malformed.
    lines_by_file = {
        "transactions.csv": [
            ",".join(schemas.LEDGER.names),
            "T1,S1,2024-09-30,2024-09,100.0,0.1,10.0,40,0.0,0.0,50.0,Processed,UPI",
            "T2,S1,2024-10-01,2024-10,1000.0,0.1,100.0,0,0.0,-75.5,824.5,Discrepancy,NEFT",
            "T3,S1,2024-10-02,2024-10,N/A,0.1,100.0,0,0.0,0.0,900.0,Processed,NEFT",
        ],
        "sellers.csv": [
            ",".join(schemas.SELLERS.names),
            "S1,Alder,Books,Gold,East,2022-03-09",
        ],
        "policy.json": ['{"large_discrepancy": 75.25}'],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    ledger_dir = tmp_path / "books"
    report_dir = tmp_path / "report"

    run(
        "load-csv",
        layout="ledger",
        files=tmp_path / "transactions.csv",
        delivery=2,
        output=ledger_dir,
    )
    rejected_df = published(spark, ledger_dir, "rejected_lines")
    assert collect_values(rejected_df, "line_id", "file_name") == [
        (2 * 10**13 + 4, "transactions.csv")
    ]

    run(
        "reconcile",
        ledger=ledger_dir / "payout_ledger",
        sellers=tmp_path / "sellers.csv",
        output=report_dir,
        months=["2024-10", "2024-12"],
        policy=tmp_path / "policy.json",
        fmt="csv",
    )
    assert "1 transactions with discrepancy > ₹75.25" in capsys.readouterr().out
    summary_df = published(spark, report_dir, "monthly_summary")
    assert collect_by_key(summary_df, "month", "total_net_payout") == {
        "2024-10": "824.50"
    }

    run("locate", output=report_dir)
    assert len(capsys.readouterr().out.splitlines()) == 4


@pytest.mark.parametrize(
    ("steps", "table"),
    [
        (["build feed sellers"], "payout_ledger_csv"),
        (["store-ledger ledger", "merge feed sellers"], "rejected_sales"),
        (["update-register updates sellers"], "sellers"),
        (["statements ledger payments"], "seller_statements"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_jobs_publish_their_tables(spark, awkward_dir, out, steps, table):
    for command, *inputs in map(str.split, steps):
        run(
            command,
            output=out,
            **{i: f"{awkward_dir}/{INPUTS[i]}.parquet" for i in inputs},
        )
    assert not published(spark, out, table).isEmpty()


def test_follow_feed_publishes_consistent_ledger_and_daily_totals(
    spark, awkward_dir, tmp_path, out
):
    feed_dir = str(tmp_path / "inbox")
    spark.read.parquet(f"{awkward_dir}/raw_transactions.parquet").write.parquet(
        feed_dir
    )
    run(
        "follow-feed",
        feed=feed_dir,
        sellers=f"{awkward_dir}/sellers.parquet",
        output=out,
    )
    daily_counts = collect_values(
        published(spark, f"{out}/totals", "daily_totals"), "transactions"
    )
    assert (
        sum(daily_counts)
        == published(spark, f"{out}/books", "payout_ledger").count()
        > 0
    )


def test_listed_query_can_be_run_and_saved(spark, awkward_dir, out, capsys):
    run("queries")
    assert "tier_distribution" in capsys.readouterr().out
    run("query", name="tier_distribution", data=awkward_dir, output=out)
    assert published(spark, out, "tier_distribution").columns == [
        "tier",
        "sellers",
        "share_pct",
    ]
    with pytest.raises(SystemExit, match="no query"):
        run("query", name="nonsense", data=awkward_dir)


def test_sql_command_writes_full_result_to_printed_path(
    spark, awkward_dir, out, capsys
):
    input_paths = {
        name: f"{awkward_dir}/{INPUTS[name]}.parquet" for name in ("ledger", "sellers")
    }
    run(
        "sql", text="SELECT transaction_id FROM transactions", output=out, **input_paths
    )
    table, path = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert table == "result"
    assert (
        spark.read.parquet(path).count()
        == spark.read.parquet(input_paths["ledger"]).count()
        > 50
    )
