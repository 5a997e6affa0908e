"""Read and write spreadsheet-compatible RFC 4180 CSV with a header, UTF-8 and ISO dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import MAX_ROWS_PER_FILE

# Spark's defaults escape with backslashes and trim whitespace, both of which corrupt seller names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write CSV files to a new directory in parallel, each with a header and no index column.

    Fields may contain newlines, so files are not splittable; ``max_rows_per_file`` caps their size.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files with ``schema``, failing on a header mismatch or a malformed record."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options).csv(path)
