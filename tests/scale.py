"""Test helper for running large-table code paths on small tables."""

from contextlib import contextmanager
from unittest.mock import patch

from tillbook.distributed import joins, ordered
from tillbook.sources import keyed


@contextmanager
def planned_as_if_large(spark):
    """Temporarily force salted joins, range-partitioned running totals and deferred merges."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with (
            patch.object(joins, "SAMPLED_SHARE", 1.0),
            patch.object(ordered, "SMALL_GROUP_ROWS", 0),
            patch.object(keyed, "SMALL_TABLE_BYTES", 0),
        ):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
