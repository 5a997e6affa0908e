"""Duplicate detection for large tables in which duplicates are rare."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.sources.scratch import materialize


def find_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Return all rows that are duplicated on ``key_cols``, plus rare false positives.

    Only a hash of those columns is shuffled. The caller compares actual values on the small
    candidate set, which also removes any false positives caused by hash collisions.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*key_cols))
    duplicate_hashes = (
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeats")
    return lookup_join(
        hashed_df, duplicate_hashes, "_hash", spread_by=spread_by, how="left_semi"
    ).drop("_hash")
