"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.actions import run_concurrently
from tillbook.sources.files import TemporaryFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new, empty folder under ``spark.checkpoint.dir``, which its maker may discard early."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"tillbook-{label}")


def _write_and_reload(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing it to a temporary Parquet table and reading it back.

    Like ``checkpoint()``, this truncates the lineage. It also provides accurate size statistics for
    join planning and enables column pruning and filter pushdown on later reads.
    """
    return _write_and_reload(create_temp_folder(rows.sparkSession, label), rows)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, so long-running jobs do not leak temp files."""
    folder = create_temp_folder(rows.sparkSession, label)
    try:
        yield _write_and_reload(folder, rows)
    finally:
        folder.discard()


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize DataFrames concurrently, labelled by keyword, and return them in order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, name) for name, df in tables.items())
    )


class IterationCheckpoint:
    """A rolling checkpoint for loops in which each iteration reads only the previous result."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize this iteration's result, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_temp_folder(
            rows.sparkSession, self._label
        )
        materialized_df = _write_and_reload(self._folder, rows)
        if previous_folder:
            previous_folder.discard()
        return materialized_df
