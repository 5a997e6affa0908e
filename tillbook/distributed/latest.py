"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key. Ties must be exact duplicates.

    Spark also applies the rank filter before the shuffle (a partial ``WindowGroupLimit``), so each
    task shuffles one row per key regardless of how many versions or duplicates it has.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, version_cols)
    )
    return (
        df.withColumn("_nth", F.row_number().over(latest_first))
        .filter("_nth = 1")
        .drop("_nth")
    )
