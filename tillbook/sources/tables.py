"""Read input tables with their declared schemas.

A location is a Parquet file or folder, a CSV file or folder whose name ends in ``.csv``, or
``<root>/<table>`` for a table that a job has published in the output folder ``<root>``.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources import schemas
from tillbook.sources.csv_files import read_csv
from tillbook.sources.files import Folder
from tillbook.sources.keyed import KeyedTable, read_published
from tillbook.sources.publishing import OutputFolder, Release

# Names of the tables that jobs publish.
LEDGER_TABLE = "payout_ledger"
SELLERS_TABLE = "sellers"
REJECTED_TABLE = "rejected_sales"

QUARANTINE = KeyedTable(
    REJECTED_TABLE, keys=("transaction_id", "revision"), version=("sent_at",)
)

# Tracks the source revision of each ledger row that was settled from a feed.
REVISIONS = KeyedTable("revisions", keys=("transaction_id",), version=("revision",))


def _resolve_published_table(
    spark: SparkSession, location: str
) -> tuple[Release, str] | None:
    folder = Folder(spark, location)
    if folder.exists():
        return None
    root, table = posixpath.split(folder.path)
    release = OutputFolder(spark, root or ".").current()
    return (release, table) if table in release else None


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with ``schema``; raise ``SchemaMismatchError`` on a missing or mistyped column.

    Without this check, Spark would fill a missing column with nulls, which settlement treats as zero.
    """
    schemas.require_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet, CSV or published table and validate it against ``schema``."""
    location = str(location)
    if published := _resolve_published_table(spark, location):
        df = read_published(*published)
        schemas.require_columns(df.schema, schema, location)
        return df.selectExpr(*schema.names)
    read_fn = read_csv if location.rstrip("/").endswith(".csv") else read_parquet
    return read_fn(spark, location, schema)


def fingerprint(spark: SparkSession, *locations: str) -> str:
    """Return a hash that changes when any file in these tables is added, deleted or rewritten."""
    paths = []
    for location in locations:
        published = _resolve_published_table(spark, location)
        paths += published[0].paths(published[1]) if published else [location]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])


def register_views(ledger: DataFrame, sellers: DataFrame) -> None:
    """Register temp views: ``sellers``, and the ledger as ``payout_ledger`` and ``transactions``."""
    ledger.createOrReplaceTempView(LEDGER_TABLE)
    ledger.createOrReplaceTempView("transactions")
    sellers.createOrReplaceTempView(SELLERS_TABLE)


class DataFolder:
    """A folder of input tables stored as ``<name>.parquet``. Reads do not trigger a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.path}/{table}.parquet"

    def locations(self, *tables: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.location(table) for table in tables]

    def read(self, table: str) -> DataFrame:
        """Read the given table with its declared schema and column order."""
        schema = schemas.SCHEMAS_BY_TABLE[table]
        df = self.spark.read.schema(schema).parquet(self.location(table))
        return df.selectExpr(*schema.names)

    @property
    def ledger(self) -> DataFrame:
        """The payout ledger of settled sales."""
        return self.read("payout_ledger")

    @property
    def sellers(self) -> DataFrame:
        """The seller dimension table."""
        return self.read("sellers")

    @property
    def feed(self) -> DataFrame:
        """The raw transactions awaiting settlement."""
        return self.read("raw_transactions")

    @property
    def payments(self) -> DataFrame:
        """The bank's payout attempts."""
        return self.read("bank_payments")

    @property
    def seller_updates(self) -> DataFrame:
        """The change records for the sellers table."""
        return self.read("seller_updates")
