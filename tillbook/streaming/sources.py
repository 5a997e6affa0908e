"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import Folder, rows_per_file
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import read_parquet

MAX_BYTES_PER_BATCH = 64 * 2**30


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with the given schema."""
    return _read_parquet_stream(
        spark, folder, schema, maxBytesPerTrigger=bytes_per_batch
    )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_batches: int = 3,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Replay an entire Parquet table as a stream to backfill a streaming job.

    Targets ``min_batches`` micro-batches, or more if ``bytes_per_batch`` requires it. A table with
    at least ``min_batches`` files is streamed in place; otherwise it is first split into scratch files.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < min_batches:
        path = f"{scratch_folder(spark, 'replay')}/rows"
        rows_per_batch = math.ceil(df.count() / min_batches)
        df.write.option(
            "maxRecordsPerFile", rows_per_file(spark, rows_per_batch)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    if Folder(spark, path).size() > min_batches * bytes_per_batch:
        return read_stream(spark, path, schema, bytes_per_batch)
    files_per_batch = math.ceil(len(df.inputFiles()) / min_batches)
    return _read_parquet_stream(spark, path, schema, maxFilesPerTrigger=files_per_batch)


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(str(folder)).selectExpr(*schema.names)
