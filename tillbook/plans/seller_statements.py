"""Publish monthly account statements for sellers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.balances import build_monthly_statements
from tillbook.sources import schemas
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.tables import read_table

STATEMENTS_TABLE = "seller_statements"


def publish_statements(
    spark: SparkSession, ledger_path: str, payments_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``seller_statements`` table and return the written data."""
    ledger = read_table(spark, ledger_path, schemas.LEDGER)
    payments = read_table(spark, payments_path, schemas.PAYMENTS)
    with OutputFolder(spark, output_dir).publishing() as draft:
        return draft.replace(
            STATEMENTS_TABLE, build_monthly_statements(ledger, payments)
        )
