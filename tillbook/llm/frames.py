"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.distributed.latest import get_latest_by_key
from tillbook.llm.arrays import Columns, Rows, release_memory, to_batch
from tillbook.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text() -> Column:
    """Return the document text as stored, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text())


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def pack_row_struct(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``extra_cols`` without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in extra_cols.items())
    )


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``key`` value listed in the single-column ``keys_df``.

    ``key`` must be non-null. Texts are shuffled once, and each task emits only one row per key
    regardless of how many duplicates it has.
    """
    deduped_df = get_latest_by_key(
        pack_row_struct(docs, key=key, tie=F.xxhash64(text())), ["key"], ["tie"]
    )
    return unpack_row_struct(deduped_df.join(keys_df.toDF("key"), "key", "left_semi"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns | Rows]],
    ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain named arrays or lists of rows."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_batch(result, schema) for result in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, ddl)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes instead of at garbage collection.

    This limits a multi-phase job's disk usage to its largest phase rather than the sum of all phases.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and delete its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, label)
