"""Helpers for running streaming queries with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.sources.publishing import DraftRelease, OutputFolder

CHECKPOINT = "checkpoint"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Use RocksDB because state is unbounded without a watermark and would exhaust the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``output_dir``.

    ``every`` is the trigger interval, such as ``"1 minute"``; with ``None`` the query processes all
    available data and stops. For a stateful query, ``state_partitions`` is fixed at the first start
    and cannot be changed later; it defaults to the session's number of shuffle partitions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/{CHECKPOINT}").trigger(
        **trigger
    )
    with _QUERY_START_LOCK:
        settings = {
            k: v for k, v in _STATE_DEFAULTS.items() if spark.conf.get(k, None) is None
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _temporary_conf(spark, settings):
            return writer.start()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it. Rows sharing a key must be identical.

    Rows are first deduplicated map-side, so a heavily duplicated key does not overload one task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [*keys]
    )


def publish_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DraftRelease, DataFrame, int], None],
    *,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish one release per micro-batch, populated by ``process_batch(draft, batch, batch_id)``.

    Spark may replay the last micro-batch after a restart. Each release records its batch ID, so
    publishing is idempotent: a batch that was already published is not applied again.
    """
    output = OutputFolder(stream.sparkSession, output_dir)
    if "batch_id" in output.current().notes and not output.folder.exists(CHECKPOINT):
        raise FileNotFoundError(
            f"{output_dir} has streamed tables but has lost their checkpoint"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= output.current().notes.get("batch_id", -1):
            # Already published, but the batch must still run to keep Spark's state store in sync.
            batch.write.format("noop").mode("append").save()
            return
        with output.publishing({"batch_id": batch_id}) as draft:
            process_batch(draft, batch, batch_id)

    writer = stream.writeStream.foreachBatch(publish_batch)
    return start(stream.sparkSession, writer, output_dir, every, state_partitions)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
