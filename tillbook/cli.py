"""Run tillbook's jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.controls import compute_column_checksums, row_counts
from tillbook.operators.csv_lines import LEDGER_CSV, SELLER_CSV
from tillbook.plans import exports, ledger_merge, register_upkeep
from tillbook.plans.csv_load import load_lines
from tillbook.plans.ledger_build import build_ledger
from tillbook.plans.period_close import close_period
from tillbook.plans.query_bank import run_query_bank, run_sql
from tillbook.plans.reconciliation import Report, run_reconciliation
from tillbook.plans.seller_statements import publish_statements
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.queries import catalog
from tillbook.session import build_session
from tillbook.sources import schemas
from tillbook.sources.deliveries import read_delivery
from tillbook.sources.files import Folder
from tillbook.sources.publishing import FORMATS, OutputFolder
from tillbook.sources.tables import read_table
from tillbook.streaming.alerts import start_discrepancy_alerts
from tillbook.streaming.confirmations import start_payment_confirmation
from tillbook.streaming.daily_totals import start_daily_totals
from tillbook.streaming.flag_rates import start_flag_rates
from tillbook.streaming.runtime import await_all
from tillbook.streaming.seller_risk import start_seller_risk
from tillbook.streaming.settlement import start_settlement
from tillbook.streaming.sources import MAX_BYTES_PER_BATCH, read_stream

_CSV_LAYOUTS = {"ledger": LEDGER_CSV, "sellers": SELLER_CSV}

# Each command parameter maps to the CLI option of the same name, required unless it has a default.
_OPTIONS = {
    "feed": {"help": "location of the raw sales"},
    "ledger": {"help": "location of the ledger"},
    "sellers": {"help": "location of the seller register"},
    "updates": {"help": "location of the changes to the register"},
    "payments": {"help": "location of the bank's payments"},
    "output": {"help": "folder to publish in"},
    "threshold": {"type": Decimal, "help": "list only discrepancies larger than this"},
    "months": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "booking months, as yyyy-MM",
    },
    "fmt": {"choices": FORMATS, "help": "format of the published tables"},
    "policy": {
        "type": lambda path: Policy.from_json(Path(path).read_text(encoding="utf-8")),
        "help": "JSON file with the rules that differ from the defaults",
    },
    "every": {
        "help": "time between batches, such as '1 minute'; without it, catch up and stop"
    },
    "bytes_per_batch": {"type": int, "help": "the most input that one batch takes"},
    "state_partitions": {
        "type": int,
        "help": "tasks that share the state; fixed at the first run",
    },
    "layout": {
        "choices": sorted(_CSV_LAYOUTS),
        "help": "the table that the files hold",
    },
    "files": {"help": "the delivered CSV file, or a folder of them"},
    "delivery": {
        "type": int,
        "help": "number of the delivery; a higher one wins over a lower",
    },
    "text": {"help": "one SQL statement"},
    "name": {"help": "a query, as listed by the 'queries' command"},
    "data": {"help": "folder that holds the tables as <table>.parquet"},
}


def _show_results(**results: DataFrame) -> None:
    for title, df in results.items():
        print(title.replace("_", " ").capitalize())
        df.show(50, truncate=60)


def _write_or_show(name: str, df: DataFrame, output: str | None, fmt: str) -> None:
    if output:
        with OutputFolder(df.sparkSession, output).publishing() as draft:
            df = draft.replace(name, df, fmt)
    _show_results(**{name: df})


def _show_locations(spark: SparkSession, output: str) -> None:
    """Print the current paths of each table; some jobs publish to subfolders of ``output``."""
    folder = Folder(spark, output)
    for name in ("", *folder.children()):
        if folder.exists(f"{name}/releases"):
            release = OutputFolder(spark, f"{folder.path}/{name}").current()
            for table in sorted(release.tables):
                for path in release.paths(table):
                    print(f"{table}\t{path}")


def _show_report(report: Report) -> None:
    monthly_df = report.section("monthly_summary").orderBy("month")
    _show_results(
        sections=report.control_totals(),
        monthly_summary=monthly_df,
        alerts=report.alerts(),
    )


def build(spark, feed, sellers, output, policy=DEFAULT_POLICY):
    """Settle a feed and overwrite the stored ledger, the seller register and their CSV exports."""
    _show_results(
        control_totals=build_ledger(spark, feed, sellers, output, policy=policy)
    )


def store_ledger(spark, ledger, output):
    """Initialize the stored ledger from an existing one, so that feeds can be merged into it."""
    ledger_merge.store_ledger(spark, ledger, output)


def merge(spark, feed, sellers, output, policy=DEFAULT_POLICY):
    """Upsert new and corrected sales into the stored ledger."""
    merge_result = ledger_merge.merge_feed(spark, feed, sellers, output, policy=policy)
    _show_results(restatement=merge_result.restatement())


def reconcile(
    spark,
    ledger,
    sellers,
    output,
    threshold=0,
    months=None,
    fmt="parquet",
    policy=DEFAULT_POLICY,
):
    """Write the four-section reconciliation report, and print its summary and alerts."""
    options = {"months": months, "fmt": fmt, "policy": policy}
    _show_report(
        run_reconciliation(spark, ledger, sellers, output, threshold, **options)
    )


def close(
    spark, feed, sellers, output, threshold=0, fmt="parquet", policy=DEFAULT_POLICY
):
    """Build the ledger and reconcile it; a rerun resumes where the last one stopped."""
    _show_report(
        close_period(spark, feed, sellers, output, threshold, fmt=fmt, policy=policy)
    )


def query_bank(spark, ledger, sellers, output, fmt="parquet", policy=DEFAULT_POLICY):
    """Run the six predefined SQL queries and save their results."""
    _show_results(
        statements=run_query_bank(
            spark, ledger, sellers, output, fmt=fmt, policy=policy
        )
    )


def sql(spark, ledger, sellers, text, output=None, fmt="parquet"):
    """Run a SQL query on 'transactions' and 'sellers'; publish all rows if given a folder."""
    ledger_df = read_table(spark, ledger, schemas.LEDGER)
    result_df = run_sql(ledger_df, read_table(spark, sellers, schemas.SELLERS), text)
    _write_or_show("result", result_df, output, fmt)


def export_dashboard(spark, ledger, sellers, output, policy=DEFAULT_POLICY):
    """Refresh the dashboard's CSV downloads."""
    downloads = exports.export_dashboard(spark, ledger, sellers, output, policy)
    _show_results(downloads=row_counts("view_name", downloads))


def export_tables(spark, ledger, sellers, output):
    """Export the ledger and seller register as CSV, and print checksums of the written data."""
    _show_results(
        checksums=compute_column_checksums(
            exports.export_tables(spark, ledger, sellers, output)
        )
    )


def load_csv(spark, layout, files, delivery, output):
    """Load delivered CSV files into a typed table, quarantining malformed lines."""
    _show_results(
        loaded=load_lines(
            read_delivery(spark, files, delivery), _CSV_LAYOUTS[layout], output
        )
    )


def update_register(spark, updates, output, sellers=None):
    """Apply updates to the stored seller register; pass an initial snapshot on the first run."""
    if sellers:
        register_upkeep.store_register(spark, sellers, output)
    _show_results(register=register_upkeep.apply_updates(spark, updates, output))


def tier_history(spark, sellers, updates, output):
    """Write the effective-dated history of each seller's tier."""
    _show_results(
        history=register_upkeep.publish_tier_history(spark, sellers, updates, output)
    )


def statements(spark, ledger, payments, output):
    """Write each seller's monthly account statements."""
    _show_results(statements=publish_statements(spark, ledger, payments, output))


def follow_feed(
    spark,
    feed,
    sellers,
    output,
    every=None,
    bytes_per_batch=MAX_BYTES_PER_BATCH,
    state_partitions=None,
    policy=DEFAULT_POLICY,
):
    """Stream a feed folder into a live ledger, daily totals, an alert log and flag rates."""
    sales_stream = read_stream(spark, feed, schemas.FEED, bytes_per_batch)
    stateful_options = {"every": every, "state_partitions": state_partitions}
    sellers_df = read_table(spark, sellers, schemas.SELLERS)
    await_all(
        start_settlement(
            sales_stream, sellers_df, f"{output}/books", every=every, policy=policy
        ),
        start_daily_totals(
            sales_stream, sellers_df, f"{output}/totals", every=every, policy=policy
        ),
        start_discrepancy_alerts(
            sales_stream,
            sellers_df,
            f"{output}/alerts",
            policy=policy,
            **stateful_options,
        ),
        start_flag_rates(sales_stream, f"{output}/flags", **stateful_options),
    )


def follow_ledger(
    spark,
    ledger,
    payments,
    sellers,
    output,
    every=None,
    bytes_per_batch=MAX_BYTES_PER_BATCH,
    policy=DEFAULT_POLICY,
):
    """Stream ledger and payment folders into live risk scores and payment confirmations."""
    ledger_stream = read_stream(spark, ledger, schemas.LEDGER, bytes_per_batch)
    payments_stream = read_stream(spark, payments, schemas.PAYMENTS, bytes_per_batch)
    sellers_df = read_table(spark, sellers, schemas.SELLERS)
    await_all(
        start_seller_risk(
            ledger_stream, sellers_df, f"{output}/risk", every=every, policy=policy
        ),
        start_payment_confirmation(
            ledger_stream, payments_stream, f"{output}/bank", every=every
        ),
    )


def query(spark, name, data, output=None, fmt="parquet"):
    """Run a built-in query; print its first rows, and publish all if given an output folder."""
    queries_by_name = catalog()
    if name not in queries_by_name:
        raise SystemExit(
            f"there is no query {name!r}; the 'queries' command lists them"
        )
    _write_or_show(name, queries_by_name[name](spark, data), output, fmt)


def queries():
    """List the built-in queries."""
    for name, query_fn in catalog().items():
        print(f"{name:30}{inspect.getdoc(query_fn)}")


def locate(spark, output):
    """Print each table's current paths, and the superseded paths that can be expired."""
    for path in OutputFolder(spark, output).superseded():
        print(f"(superseded)\t{path}")


COMMANDS: tuple[Callable[..., None], ...] = (
    build,
    store_ledger,
    merge,
    reconcile,
    close,
    query_bank,
    sql,
    export_dashboard,
    export_tables,
    load_csv,
    update_register,
    tier_history,
    statements,
    follow_feed,
    follow_ledger,
    query,
    queries,
    locate,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, parameter in inspect.signature(command).parameters.items():
            if option != "spark":
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print its output table locations."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session()
    command(**arguments)
    if "output" in arguments:
        _show_locations(arguments["spark"], arguments["output"])
