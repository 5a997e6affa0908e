"""Load raw CSV lines into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.actions import run_concurrently
from tillbook.operators.csv_lines import (
    CsvTableSpec,
    filter_valid_lines,
    parse_lines,
    rejected_lines,
)
from tillbook.sources import schemas
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

REJECTED_LINES = KeyedTable("rejected_lines", keys=("line_id",), version=("line_id",))


def load_delivery(
    spark: SparkSession, lines_path: str, spec: CsvTableSpec, output_dir: str
) -> DataFrame:
    """Read a stored table of raw CSV lines and load it with ``load_lines``."""
    return load_lines(
        read_table(spark, lines_path, schemas.CSV_LINES), spec, output_dir
    )


def load_lines(lines: DataFrame, spec: CsvTableSpec, output_dir: str) -> DataFrame:
    """Upsert CSV lines into the spec's table in ``output_dir`` and return that table.

    The latest valid line per key is kept, within and across deliveries, so reloading is idempotent.
    Invalid lines are written to ``rejected_lines`` with their file, text and rejection reason.
    """
    spark = lines.sparkSession
    parsed = materialize(parse_lines(lines, spec), "parsed-lines")
    table = KeyedTable(spec.table, keys=(spec.key,), version=("line_id",))
    with OutputFolder(spark, output_dir).publishing() as draft:
        run_concurrently(
            spark,
            lambda: table.merge(draft, filter_valid_lines(parsed, spec)),
            lambda: REJECTED_LINES.merge(draft, rejected_lines(parsed)),
        )
        return table.read(draft).select(*spec.schema.names)
