"""Store a tokenized corpus as entropy-coded files that can be decoded in parallel.

    <path>/blocks/part-*.parquet    encoded blocks, in ascending ``doc_id`` order
    <path>/table.json               shared frequency table; written last as a success marker

Each block contains whole documents and can be decoded with only the frequency table:

    first_token    number of preceding tokens       | the block's checkpoint: its corpus offset
    states         rANS state of each lane          | and initial decoder state
    doc_ids, lengths    id and token count of each document
    stream         interleaved rANS words
    checksum       CRC-32 of the decoded contents
"""

import json
import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.llm.arrays import (
    Columns,
    Rows,
    flatten,
    serialize_arrays,
    lengths_to_offsets,
    slice_by_bytes,
    deserialize_arrays,
    unflatten,
)
from tillbook.llm.blocks import Block
from tillbook.llm.bpe import (
    encode_distinct_words,
    build_pre_token_blocks,
    get_document_token_ids,
    get_word_token_ids,
    get_word_indices,
)
from tillbook.llm.frames import (
    doc_id,
    checkpoint_and_free_shuffles,
    map_batches,
    releasing_shuffles,
    text,
)
from tillbook.llm.rans import STATE, WORD, CorruptBlockError, FrequencyTable
from tillbook.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from tillbook.sources.files import Folder

_FORMAT = "tillbook-rans-1"
_COUNTS_PER_TASK = 500
_ENCODED_BLOCK_SCHEMA = (
    "first_token long, end_token long, doc_ids array<long>, lengths array<long>, "
    "states binary, stream binary, checksum long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    block_tokens: int = 2**21,
    file_tokens: int = 2**24,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    The frequency table is built from every token in the corpus. Null or empty text encodes to just
    ``end_id``. Null document ids sort first, rows with the same id are ordered by text hash, and
    duplicate rows are preserved. Other columns are ignored. A block may exceed ``block_tokens`` to
    avoid splitting a long document. Empty input produces files that read back as empty.
    """
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = docs.select(doc_id(), text().alias("text")).repartitionByRange(
        *sort_keys
    )
    blocks = build_pre_token_blocks(partitioned.sortWithinPartitions(*sort_keys))
    word_ids = checkpoint_and_free_shuffles(
        encode_distinct_words(blocks, vocabulary), "word-ids"
    )

    counts = blocks.join(
        partial(_count_block_ids, end_id), "block long, n long, by_id binary", word_ids
    )
    counts = checkpoint_and_free_shuffles(counts, "id-counts")
    totals = _aggregate_id_counts(counts, end_id)
    checkpoints = with_running_aggregates(
        counts.drop("by_id"), [], ["block"], sums={"end": F.col("n")}
    )
    checkpoints = checkpoints.selectExpr("block", "end - n AS first_token")

    num_tokens = int(totals.sum())
    totals[end_id] = max(totals[end_id], 1)
    table = FrequencyTable.from_counts(totals)
    encode = partial(_encode_block, table, end_id, block_tokens)
    encoded = blocks.join(encode, _ENCODED_BLOCK_SCHEMA, word_ids, checkpoints)
    file_index = F.expr(f"CAST(first_token div {file_tokens} AS int)")
    file_partitions = encoded.repartitionById(
        max(math.ceil(num_tokens / file_tokens), 1), file_index
    )
    writer = file_partitions.sortWithinPartitions("first_token").write.option(
        "compression", "none"
    )
    with releasing_shuffles(docs.sparkSession):
        writer.option("parquet.enable.dictionary", False).parquet(f"{path}/blocks")
    blocks.discard()

    header = {
        "format": _FORMAT,
        "tokens": num_tokens,
        "frequencies": table.frequencies.tolist(),
    }
    Folder(docs.sparkSession, path).create_text("table.json", json.dumps(header))


def read_token_files(
    spark: SparkSession, path: str, token_range: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and packed ``ids``.

    If ``token_range`` is given, only documents that overlap it are returned, and only their blocks
    are read. A corrupt block raises ``CorruptBlockError``.
    """
    header = json.loads(Folder(spark, path).read_text("table.json"))
    if header.get("format") != _FORMAT:
        raise ValueError(f"{path} does not hold token files of the format {_FORMAT}")
    decode = partial(_decode_blocks, FrequencyTable(header["frequencies"]))
    start, end = (
        (0, header["tokens"])
        if token_range is None
        else (token_range.start, token_range.stop)
    )
    encoded = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    encoded = encoded.filter(f"first_token < {end} AND end_token > {start}")
    documents = map_batches(
        encoded, decode, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.filter(f"start < {end} AND start + n_tokens > {start}")


def _count_block_ids(end_id: int, block: Block, word_ids: pa.Table) -> Rows:
    """Count the occurrences of each token id in a block, using its word frequencies."""
    ids, offsets = flatten(get_word_token_ids(block, word_ids), TOKEN_ID_DTYPE)
    word_counts = np.bincount(get_word_indices(block), minlength=len(offsets) - 1)
    counts = np.bincount(
        ids, np.repeat(word_counts, np.diff(offsets)), end_id + 1
    ).astype(np.int64)
    counts[end_id] += len(block["doc_id"])
    return [
        {
            "block": block.number,
            "n": counts.sum(),
            "by_id": serialize_arrays({"n": counts}),
        }
    ]


def _aggregate_id_counts(counts: DataFrame, end_id: int) -> np.ndarray:
    """Sum the token id counts across blocks. The result size is bounded by the vocabulary size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        totals = np.zeros(0, np.int64)
        for serialized in (
            serialized for batch in batches for serialized in batch["by_id"]
        ):
            partial_counts = deserialize_arrays(serialized)["n"].to_numpy()
            totals = np.pad(totals, (0, max(len(partial_counts) - len(totals), 0)))
            totals[: len(partial_counts)] += partial_counts
        yield [{"by_id": serialize_arrays({"n": totals})}]

    # Tree aggregation: each level reduces every few hundred rows to one.
    num_rows = counts.count()
    while num_rows > 1:
        num_rows = math.ceil(num_rows / _COUNTS_PER_TASK)
        counts = map_batches(
            counts.select("by_id").repartition(num_rows), sum_partition, "by_id binary"
        )
    aggregated = counts.toArrow()["by_id"]
    return (
        deserialize_arrays(aggregated[0])["n"].to_numpy().copy()
        if num_rows
        else np.zeros(end_id + 1, np.int64)
    )


def _encode_block(
    table: FrequencyTable,
    end_id: int,
    block_tokens: int,
    block: Block,
    word_ids: pa.Table,
    checkpoint: pa.Table,
) -> Rows:
    documents = get_document_token_ids(block, word_ids).combine_chunks()
    rows = []
    first_token = checkpoint["first_token"][0].as_py()
    for doc_slice in slice_by_bytes(documents, block_tokens * TOKEN_ID_DTYPE.itemsize):
        ids, offsets = flatten(documents[doc_slice], TOKEN_ID_DTYPE)
        ids = np.insert(ids, offsets[1:], end_id)
        states, stream = table.encode(ids)
        row = {
            "first_token": first_token,
            "end_token": first_token + len(ids),
            "doc_ids": block["doc_id"][doc_slice].to_pylist(),
            "lengths": (np.diff(offsets) + 1).tolist(),
            "states": states.tobytes(),
            "stream": stream.tobytes(),
        }
        rows.append(row | {"checksum": _checksum(row, ids)})
        first_token += len(ids)
    return rows


def _decode_blocks(
    table: FrequencyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch[i : i + 1].to_pylist()
            offsets = lengths_to_offsets(row["lengths"])
            states = np.frombuffer(row["states"], STATE)
            stream = np.frombuffer(row["stream"], WORD)
            ids = table.decode(states, stream, row["end_token"] - row["first_token"])
            if _checksum(row, ids) != row["checksum"]:
                raise CorruptBlockError(
                    f"wrong checksum in the block at token {row['first_token']}"
                )
            yield {
                "doc_id": row["doc_ids"],
                "start": row["first_token"] + offsets[:-1],
                "n_tokens": row["lengths"],
                "ids": unflatten(ids, offsets),
            }


def _checksum(row: dict, ids: np.ndarray) -> int:
    metadata = json.dumps([row["first_token"], row["doc_ids"], row["lengths"]])
    return zlib.crc32(ids, zlib.crc32(metadata.encode()))
