"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# After salting the 128 most frequent keys, every remaining key has under 1% of the rows.
_MAX_SALTED_KEYS = 128
SAMPLED_SHARE = 0.01
_MIN_SAMPLED_ROWS = 3
_STREAMING_SALT_BUCKETS = 16

# Splits are hashed to tasks, so they must be smaller than a task's share to balance the load.
SPLITS_PER_TASK = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but high for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** " kmgtp".index(unit or " ")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return ``spark.sql.shuffle.partitions`` for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise each hot key is salted in
    proportion to its frequency, and only the lookup rows for those keys are replicated. The salt
    is a hash of ``spread_by``, a column that varies within a key, so partitioning is deterministic
    across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot keys are detected by
    sampling ``rows``. If ``rows`` is expensive to compute, pass the stored source table of its keys
    as ``keys_from``; only the key columns are read. A stream cannot be sampled, so without
    ``keys_from`` all of its keys are salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    key_source_df = rows if keys_from is None else keys_from
    if key_source_df.isStreaming:
        num_buckets = F.lit(_STREAMING_SALT_BUCKETS)
    elif hot_key_buckets := _estimate_salt_buckets(key_source_df, keys):
        buckets_by_hash = F.map_from_arrays(
            F.lit(list(hot_key_buckets)), F.lit(list(hot_key_buckets.values()))
        )
        num_buckets = F.coalesce(
            F.try_element_at(buckets_by_hash, F.hash(*keys)), F.lit(1)
        )
    else:
        return rows.join(lookup_df, keys, how)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def has_skewed_keys(rows: DataFrame, *keys: str) -> bool:
    """Return whether sampling finds a key with too many rows for a single task."""
    return bool(_estimate_salt_buckets(rows, [*keys]))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``rows`` to the distinct keys of ``keys_df`` if those can be broadcast.

    Otherwise ``rows`` is returned unfiltered, so use this only as an optimization before a join
    that drops unmatched rows anyway.
    """
    keys_df = keys_df.select(*keys).distinct()
    return (
        rows.join(F.broadcast(keys_df), [*keys], "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def _estimate_salt_buckets(rows: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to a salt bucket count. Sampling affects balance, not results."""
    sample = rows.select(F.hash(*keys).alias("key_hash")).sample(SAMPLED_SHARE, seed=0)
    counts = (
        sample.rollup("key_hash").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS + 1))
    bucket_size = top_counts.pop(None, 0) / (
        SPLITS_PER_TASK * get_shuffle_partitions(rows)
    )
    return {
        key_hash: math.ceil(n / bucket_size)
        for key_hash, n in top_counts.items()
        if n > bucket_size
    }
