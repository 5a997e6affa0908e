"""Table I/O queries: Parquet reads and writes, CSV export and CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.controls import compute_column_checksums
from tillbook.operators.csv_lines import (
    LEDGER_CSV,
    SELLER_CSV,
    parse_lines,
    rejected_lines,
)
from tillbook.plans import exports
from tillbook.plans.csv_load import load_delivery
from tillbook.plans.ledger_build import replace_tables
from tillbook.sources import schemas
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import LEDGER_TABLE, DataFolder, read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger and validate it against its declared schema."""
    return read_table(
        spark, DataFolder(spark, data_dir).location(LEDGER_TABLE), schemas.LEDGER
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ledger and seller tables, then read back the month-partitioned ledger."""
    data = DataFolder(spark, data_dir)
    output = OutputFolder(spark, scratch_folder(spark, "books"))
    with output.publishing(from_scratch=True) as draft:
        replace_tables(draft, data.ledger, data.sellers)
    return output.current().read(LEDGER_TABLE)


def _export_to_scratch(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    input_paths = DataFolder(spark, data_dir).locations("payout_ledger", "sellers")
    return exports.export_tables(spark, *input_paths, scratch_folder(spark, "export"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger and seller tables to CSV, then read back the ledger."""
    return _export_to_scratch(spark, data_dir)[LEDGER_TABLE]


def table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger and seller tables to CSV, then read them back and checksum each column."""
    return compute_column_checksums(_export_to_scratch(spark, data_dir))


def ledger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw ledger CSV lines, quarantine malformed ones and return the typed table."""
    lines_path = DataFolder(spark, data_dir).location("ledger_csv_lines")
    return load_delivery(spark, lines_path, LEDGER_CSV, scratch_folder(spark, "loaded"))


def seller_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw seller CSV lines, quarantine malformed ones and return the typed table."""
    lines_path = DataFolder(spark, data_dir).location("seller_csv_lines")
    return load_delivery(spark, lines_path, SELLER_CSV, scratch_folder(spark, "loaded"))


def ledger_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger CSV lines that cannot be loaded, with the rejection reason."""
    lines_df = DataFolder(spark, data_dir).read("ledger_csv_lines")
    return rejected_lines(parse_lines(lines_df, LEDGER_CSV)).drop("raw_line")


def seller_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller CSV lines that cannot be loaded, with the rejection reason."""
    lines_df = DataFolder(spark, data_dir).read("seller_csv_lines")
    return rejected_lines(parse_lines(lines_df, SELLER_CSV)).drop("raw_line")
