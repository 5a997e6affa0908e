"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are split into pre-tokens. Each block of documents is dictionary-encoded as its distinct
   words plus a word index for every position.
2. The distinct words of all blocks are shuffled by hash, and each is encoded once.
3. The token ids are joined back to the blocks and assembled in position order.

Positions are never shuffled, and each word is shuffled once per block regardless of its frequency.
Decoding explodes the ids and joins them to a lookup table of token bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.arrays import (
    SLICE_BYTES,
    Columns,
    flatten,
    lengths_to_offsets,
    release_memory,
    run_offsets,
    slice_by_bytes,
    unflatten,
)
from tillbook.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    BlockStore,
    process_shard_messages,
    get_reply_payloads,
    hash_to_shard,
)
from tillbook.llm.characters import character_classes, pre_tokenize
from tillbook.llm.frames import pack_row_struct, unpack_row_struct
from tillbook.llm.vocabulary import TOKEN_ID_DTYPE, RankVocabulary, Vocabulary
from tillbook.llm.words import hash_spans

# Larger blocks reduce the number of times each word is shuffled.
BLOCK_BYTES = 24 * 2**20

# Per-row overhead is several times the cost of a lookup, so decoding joins this many ids per row.
_IDS_PER_ROW = 8

# Delimiters within a message payload: a byte that never occurs in UTF-8, and an unused token id.
_WORD_SEPARATOR = b"\xff"
_ID_SEPARATOR = b"\xff" * TOKEN_ID_DTYPE.itemsize


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's full text, without special tokens, and return ``doc_id`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers; see ``unpack_ids``. A null
    or empty text produces no ids. Every input row produces one output row, including duplicate rows
    and rows with a null or duplicate ``doc_id``. Other columns are ignored.
    """

    def assemble_documents(block: Block, word_ids: pa.Table) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "ids": get_document_token_ids(block, word_ids),
        }

    blocks = build_pre_token_blocks(docs)
    word_ids = encode_distinct_words(blocks, vocabulary)
    return blocks.join(assemble_documents, "doc_id long, ids binary", word_ids)


def decode(encoded_df: DataFrame, vocabulary: RankVocabulary) -> DataFrame:
    """Decode each row's packed ``ids`` into a new binary column, ``decoded``.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id makes the row's result null.
    """
    token_lookup = {
        "id": [
            *(
                rank.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                for rank in vocabulary.ranks.values()
            ),
            b"",
        ],
        "token": [*vocabulary.ranks, b""],
    }
    # A broadcast join preserves row order, and the lookup table is only as large as the vocabulary.
    lookup_df = F.broadcast(
        encoded_df.sparkSession.createDataFrame(pa.table(token_lookup))
    )

    # Each document ends with a sentinel row, after its last id, that carries its other columns.
    bytes_per_row = _IDS_PER_ROW * TOKEN_ID_DTYPE.itemsize
    df = pack_row_struct(encoded_df, ids=F.coalesce("ids", F.lit(b"")))
    df = df.withColumn(
        "end", F.expr(f"length(ids) + pmod(-length(ids), {bytes_per_row})")
    )
    df = df.selectExpr("*", f"explode(sequence(0, end, {bytes_per_row})) AS at")
    token_cols = [f"token_{i}" for i in range(_IDS_PER_ROW)]
    for i, token_col in enumerate(token_cols):
        df = df.withColumn(
            "id", F.expr(f"substring(ids, at + {1 + i * TOKEN_ID_DTYPE.itemsize}, 4)")
        )
        df = df.join(lookup_df.toDF("id", token_col), "id", "left")
    tokens_df = df.select(
        F.expr("if(at = end, row, null) AS row"), F.concat(*token_cols).alias("token")
    )
    schema = StructType([tokens_df.schema["row"]]).add("decoded", "binary")
    return unpack_row_struct(
        tokens_df.mapInArrow(_concatenate_tokens, schema), "decoded"
    )


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to an array of integers, treating null as empty."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = flatten(packed, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return unpack(ids)


def build_pre_token_blocks(docs: DataFrame) -> BlockStore:
    """Store each block as its distinct pre-tokens plus a dictionary index for every position."""
    return BlockStore(
        docs, BLOCK_BYTES, partial(_index_pre_tokens, classes=character_classes())
    )


def encode_distinct_words(blocks: BlockStore, vocabulary: Vocabulary) -> DataFrame:
    """Return reply messages containing the token ids of each block's distinct words."""
    num_shards = blocks.shards(keys_per_shard=300_000)

    def build_requests(block: Block) -> Columns:
        words, hashes, order = _order_words_by_hash(block)
        shard_ids = hash_to_shard(hashes[order], num_shards)
        offsets = run_offsets(shard_ids)
        return block.parcels(
            shard_ids[offsets[:-1]],
            _join_cells(words.take(order), offsets, _WORD_SEPARATOR),
        )

    def encode_payloads(payloads: pa.Array) -> pa.Array:
        word_lists = _split_cells(payloads, _WORD_SEPARATOR)
        words = word_lists.values.dictionary_encode()
        ids = vocabulary.encode_words(words.dictionary).take(words.indices)
        return _join_cells(ids, word_lists.offsets, _ID_SEPARATOR)

    return process_shard_messages(
        blocks.map(build_requests, MESSAGE_SCHEMA), encode_payloads
    )


def get_word_indices(block: Block, positions: slice = slice(None)) -> np.ndarray:
    """Return the index into the block's distinct words for each pre-token in ``positions``."""
    byte_planes = block["positions"].to_numpy().reshape(4, -1)
    return np.stack(byte_planes[:, positions], axis=1).view("<i4").ravel()


def get_word_token_ids(block: Block, word_ids: pa.Table) -> pa.Array:
    """Extract the packed token ids of each distinct word from a block's reply messages."""
    *_, order = _order_words_by_hash(block)
    return _split_cells(get_reply_payloads(word_ids), _ID_SEPARATOR).values.take(
        pc.inverse_permutation(order)
    )


def get_document_token_ids(block: Block, word_ids: pa.Table) -> pa.ChunkedArray:
    """Return the packed token ids of each document in a block, in small chunks of whole documents.

    Each chunk is sent to the JVM as a separate batch, so neither side buffers an entire block.
    """
    ids = get_word_token_ids(block, word_ids)
    offsets = lengths_to_offsets(block["lengths"].to_numpy())
    release_memory()
    chunks = []
    for start, stop in pairwise(
        run_offsets(offsets[:-1] * TOKEN_ID_DTYPE.itemsize // SLICE_BYTES)
    ):
        word_indices = get_word_indices(block, slice(offsets[start], offsets[stop]))
        content, word_offsets = flatten(ids.take(word_indices))
        doc_offsets = word_offsets[offsets[start : stop + 1] - offsets[start]]
        # Copy to drop the excess buffer capacity that Arrow allocated.
        chunks.append(unflatten(content.copy(), doc_offsets))
    return pa.chunked_array(chunks, pa.binary())


def _index_pre_tokens(texts: pa.Array, classes: np.ndarray) -> tuple[Columns, int]:
    pre_tokens, lengths = zip(
        *(pre_tokenize(texts[s], classes) for s in slice_by_bytes(texts))
    )
    encoded = pa.chunked_array(pre_tokens).dictionary_encode()
    del pre_tokens
    release_memory()
    words = encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.binary())
    # Indices compress better as byte planes: all first bytes, then all second bytes, and so on.
    byte_planes = np.empty((4, len(encoded)), np.uint8)
    for start, chunk in zip(
        lengths_to_offsets([len(chunk) for chunk in encoded.chunks]), encoded.chunks
    ):
        indices = chunk.indices.to_numpy()
        byte_planes[:, start : start + len(chunk)] = (
            indices.view(np.uint8).reshape(-1, 4).T
        )
    arrays = {
        "words": _join_cells(words, np.unique([0, len(words)]), _WORD_SEPARATOR),
        "positions": byte_planes.ravel(),
        "lengths": np.concatenate(lengths),
    }
    return arrays, len(words)


def _concatenate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the tokens up to each sentinel row. A document may span any number of batches."""
    pending, unknown_count = [], 0
    for batch in batches:
        content, offsets = flatten(batch["token"])
        sentinel_indices = np.flatnonzero(
            batch["row"].is_valid().to_numpy(zero_copy_only=False)
        )
        decoded, start = [], 0
        for stop in [*sentinel_indices.tolist(), len(batch)]:
            pending.append(content[offsets[start] : offsets[stop]].tobytes())
            unknown_count += batch["token"][start:stop].null_count
            if stop < len(batch):
                decoded.append(None if unknown_count else b"".join(pending))
                pending, unknown_count, start = [], 0, stop + 1
        if decoded:
            rows = batch["row"].take(sentinel_indices)
            yield pa.record_batch(
                {"row": rows, "decoded": pa.array(decoded, pa.binary())}
            )
    release_memory()


def _order_words_by_hash(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct words, their hashes, and the sort order used in its messages."""
    words = _split_cells(block["words"], _WORD_SEPARATOR).values
    content, offsets = flatten(words)
    hashes = hash_spans(content, offsets[:-1], offsets[1:])
    return words, hashes, np.argsort(hashes, kind="stable")


def _join_cells(items: pa.Array, offsets, separator: bytes) -> pa.Array:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
    return pc.binary_join(lists, separator)


def _split_cells(cells: pa.Array, separator: bytes) -> pa.ListArray:
    return pc.split_pattern(cells, separator)
