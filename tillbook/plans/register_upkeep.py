"""Maintain the seller register and its tier history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import register
from tillbook.sources import schemas
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.tables import SELLERS_TABLE, read_table

HISTORY_TABLE = "seller_tier_history"
REGISTER = KeyedTable(
    SELLERS_TABLE,
    keys=("seller_id",),
    version=register.CHANGE_ORDER,
    live=f"change_type = '{register.UPSERT}'",
)


def store_register(spark: SparkSession, sellers_path: str, register_dir: str) -> None:
    """Initialize the seller register from a snapshot that predates all change records."""
    sellers = read_table(spark, sellers_path, schemas.SELLERS)
    with OutputFolder(spark, register_dir).publishing() as draft:
        REGISTER.merge(draft, register.snapshot_to_changes(sellers))


def apply_updates(
    spark: SparkSession, updates_path: str, register_dir: str
) -> DataFrame:
    """Apply upserts and deletes to the seller register and return its current state.

    Each row stores the version of its latest change, and deletes are kept as tombstones. Updates
    can therefore be replayed, split into batches or arrive out of order with the same result.
    """
    updates = read_table(spark, updates_path, schemas.SELLER_UPDATES)
    with OutputFolder(spark, register_dir).publishing() as draft:
        REGISTER.merge(draft, register.filter_supported_changes(updates))
        return REGISTER.read(draft).select(*schemas.SELLERS.names)


def publish_tier_history(
    spark: SparkSession, sellers_path: str, updates_path: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``seller_tier_history`` table and return the written data."""
    sellers = read_table(spark, sellers_path, schemas.SELLERS)
    updates = read_table(spark, updates_path, schemas.SELLER_UPDATES)
    with OutputFolder(spark, output_dir).publishing() as draft:
        return draft.replace(
            HISTORY_TABLE, register.build_tier_history(sellers, updates)
        )
