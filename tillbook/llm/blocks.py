"""Corpus-wide word operations that avoid creating one Spark row per word.

Documents are stored once, in compressed blocks of several megabytes, bucketed by block number. To
compute a corpus-wide property of a word, each block sends its *distinct* words to the shards that
own their hashes. Each shard computes replies, which are joined back to the blocks without shuffling
the blocks themselves. All data from one block to one shard is packed into a single row, a message.

Even a word that makes up a third of the corpus is therefore shuffled only once per block. The shard
count scales with the corpus, so both blocks and shards stay small enough for a single task.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import get_shuffle_partitions
from tillbook.llm.arrays import (
    MAX_ROWS_PER_SLICE,
    Columns,
    Rows,
    flatten,
    serialize_arrays,
    unique_with_inverse,
    release_memory,
    run_offsets,
    slice_by_bytes,
    unique_with_counts,
    deserialize_arrays,
    to_table,
    unflatten,
)
from tillbook.llm.frames import (
    arrow_schema,
    doc_id,
    map_batches,
    valid_utf8_text,
    releasing_shuffles,
)
from tillbook.sources.scratch import create_temp_folder

MESSAGE_SCHEMA = "block long, shard int, payload binary"

_BLOCKS_PER_PARTITION = 2**20
_MAX_BUCKETS = 100_000
_FEWEST_KEYS_PER_SHARD = 20_000


class Block(dict):
    """A deserialized block: its Arrow arrays by name, plus its block number."""

    def __init__(self, number: int, arrays: dict[str, pa.Array]):
        super().__init__(arrays)
        self.number = number

    @property
    def first_address(self) -> int:
        """The address of row 0; row ``i`` is at this plus ``i``. Unlike ids, addresses are unique."""
        return self.number * MAX_ROWS_PER_SLICE

    def parcels(self, shards: np.ndarray, payloads: pa.Array) -> Columns:
        """Build messages from this block to the given shards."""
        return {
            "block": np.full(len(shards), self.number),
            "shard": shards,
            "payload": payloads,
        }

    def send(self, records: np.ndarray, hashes: np.ndarray, shards: int) -> Columns:
        """Partition records by hash into one message per shard. Hashes must be sorted ascending."""
        shard_ids = hash_to_shard(hashes, shards)
        offsets = run_offsets(shard_ids)
        return self.parcels(shard_ids[offsets[:-1]], unflatten(records, offsets))


class BlockStore:
    """A corpus stored as blocks in the shared scratch folder. Block numbers follow row order."""

    def __init__(
        self,
        docs: DataFrame,
        block_bytes: int,
        prepare: Callable[[pa.Array], tuple[Columns, int]],
    ):
        """``prepare`` maps a block's texts to the arrays to store and the block's key count."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            first_block = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            chunks = (
                batch[s]
                for batch in batches
                for s in slice_by_bytes(batch["text"], block_bytes)
            )
            for block_number, chunk in enumerate(chunks, first_block):
                arrays, num_keys = prepare(chunk["text"])
                release_memory()
                content = serialize_arrays({"doc_id": chunk["doc_id"], **arrays})
                yield {
                    "block": [block_number],
                    "keys": [num_keys],
                    "content": [content],
                }

        spark = docs.sparkSession
        self._folder = create_temp_folder(spark, "blocks")
        texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
        writer = map_batches(
            texts, build_blocks, "block long, keys long, content binary"
        ).write
        writer = writer.bucketBy(
            min(get_shuffle_partitions(docs), _MAX_BUCKETS), "block"
        )
        # Rows are megabytes each and already compressed, and readers load a whole file at once.
        writer = writer.options(compression="none", maxRecordsPerFile=8)
        writer = writer.option("parquet.enable.dictionary", False)
        table_name = f"tillbook_blocks_{uuid.uuid4().hex}"
        with releasing_shuffles(spark):
            writer.saveAsTable(table_name, "parquet", path=f"{self._folder.path}/rows")
        # The DataFrame retains the bucketing; dropping an external table does not delete its files.
        self._rows = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        self.keys = self._rows.agg(F.sum("keys")).first()[0] or 0

    def shards(self, keys_per_shard: int) -> int:
        """Return a shard count that respects ``keys_per_shard``.

        Given enough keys, the count is also high enough to keep the cluster busy.
        """
        parallelism = min(
            get_shuffle_partitions(self._rows), self.keys // _FEWEST_KEYS_PER_SHARD
        )
        return max(1, parallelism, math.ceil(self.keys / keys_per_shard))

    def map(self, func: Callable[[Block], Columns], ddl: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block_number, content in zip(batch["block"], batch["content"]):
                    yield func(Block(block_number.as_py(), deserialize_arrays(content)))

        return map_batches(self._rows, process_blocks, ddl)

    def join(
        self, func: Callable[..., Columns | Rows], ddl: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` a table of the block's rows from each side input."""
        schema = arrow_schema(ddl)
        side_columns = [side.columns for side in side_inputs]

        def process_block(block_table: pa.Table, side_rows: pa.Table) -> pa.Table:
            block = Block(
                block_table["block"][0].as_py(),
                deserialize_arrays(block_table["content"][0]),
            )
            side_tables = (
                side_rows.select(columns).filter(pc.equal(side_rows["side"], i))
                for i, columns in enumerate(side_columns)
            )
            result = to_table(func(block, *side_tables), schema)
            del block
            release_memory()
            return result

        tagged_dfs = (
            side.withColumn("side", F.lit(i)) for i, side in enumerate(side_inputs)
        )
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        cogrouped = self._rows.groupBy("block").cogroup(union_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, ddl)

    def discard(self) -> None:
        """Delete the stored blocks."""
        self._folder.discard()


def address_to_block(address: str) -> Column:
    """Return the block number for each row address in the ``address`` column."""
    return F.expr(f"{address} div {MAX_ROWS_PER_SLICE}").alias("block")


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to its shard. The mapping is monotonically non-decreasing."""
    return (((hashes >> 32) * shards) >> 32).astype(np.int32)


def process_shard_messages(
    messages: DataFrame, handler: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Group messages by shard and replace their payloads with the output of ``handler``."""

    def process_shard(shard: pa.Table) -> pa.Table:
        replies = handler(shard["payload"].combine_chunks())
        release_memory()
        return shard.select(["block", "shard"]).append_column("payload", replies)

    return messages.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


def process_shard_records(
    messages: DataFrame, dtype: np.dtype, handler: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Like ``process_shard_messages``, for fixed-size records with one reply per record."""

    def process_payloads(payloads: pa.Array) -> pa.Array:
        records, offsets = flatten(payloads, dtype)
        return unflatten(handler(records), offsets)

    return process_shard_messages(messages, process_payloads)


def get_reply_payloads(replies: pa.Table) -> pa.Array:
    """Return a block's reply payloads in the order its requests were sent."""
    return replies.sort_by("shard")["payload"].combine_chunks()


def count_hashes_across_blocks(
    blocks: BlockStore, get_hashes: Callable[..., np.ndarray], *side_inputs: DataFrame
) -> DataFrame:
    """Count each 64-bit hash across all blocks. Read the replies with ``lookup_log_counts``.

    ``get_hashes`` receives a block and, as in ``BlockStore.join``, its rows from any side inputs.
    """
    num_shards = blocks.shards(keys_per_shard=1_500_000)
    dtype = np.dtype([("key", "<u4"), ("count", "u1")])

    def build_requests(block: Block, *side_tables: pa.Table) -> Columns:
        hashes, counts = unique_with_counts(get_hashes(block, *side_tables))
        records = np.empty(len(hashes), dtype)
        records["key"], records["count"] = hashes.astype(np.uint32), _to_log_scale(
            counts
        )
        return block.send(records, hashes, num_shards)

    def sum_counts(records: np.ndarray) -> np.ndarray:
        _, key_indices = unique_with_inverse(records["key"].astype(np.uint64) << 32)
        return _to_log_scale(np.bincount(key_indices, np.exp2(records["count"] / 4)))[
            key_indices
        ]

    requests = (
        blocks.join(build_requests, MESSAGE_SCHEMA, *side_inputs)
        if side_inputs
        else blocks.map(build_requests, MESSAGE_SCHEMA)
    )
    return process_shard_records(requests, dtype, sum_counts)


def lookup_log_counts(hashes: np.ndarray, count_replies: pa.Table) -> np.ndarray:
    """Return approximately ``4 * log2(count)`` for each hash that a block submitted for counting.

    Equal hashes get the same value in every block, and 0 guarantees that a hash occurs only once.
    Shards compare only the low 32 bits of a hash, so collisions inflate a few counts.
    """
    return flatten(get_reply_payloads(count_replies))[0].take(
        unique_with_inverse(hashes)[1]
    )


def _to_log_scale(counts: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.log2(counts)).astype(np.uint8)
