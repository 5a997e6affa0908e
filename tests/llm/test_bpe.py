import random
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_tuples
from tillbook.llm import blocks, bpe
from tillbook.llm.arrays import SLICE_BYTES
from tillbook.llm.characters import SPLIT_PATTERN, character_classes, pre_tokenize
from tillbook.llm.vocabulary import TOKEN_ID_DTYPE, RankVocabulary, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return RankVocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("'strevmldA  \n  1é.漢🙂", max_size=14), max_size=5))
def test_pre_tokenize_matches_split_regex(texts):
    pre_tokens, counts = pre_tokenize(pa.array(texts, pa.string()), character_classes())
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pre_tokens.to_pylist() == [
        token.encode() for matches in expected for token in matches
    ]
    assert counts.tolist() == [len(matches) for matches in expected]


@settings(max_examples=200, deadline=None)
@given(st.text("aeinrsthé", min_size=1, max_size=60))
def test_word_merge_matches_tiktoken(vocabulary, library, word):
    assert vocabulary.merge(word.encode()) == library.encode_ordinary(word)


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "_FEWEST_KEYS_PER_SHARD", 1)
    rng = random.Random(1)
    unicode_sample = "".join(f"{chr(n)}'s" for n in range(0xE000, sys.maxunicode, 211))
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        random_text(rng, 30_000),
        *(random_text(rng, 200) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (4, "one"), (4, "other"), (None, "no id")]

    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    actual = decoded_df.select("doc_id", bpe.unpack_ids("ids"), "decoded").collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(text)) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_encodes_each_distinct_word_once_without_shuffling_blocks(spark, vocabulary):
    encoded_word_count = spark.sparkContext.accumulator(0)

    class CountingVocabulary:
        def encode_words(self, words):
            encoded_word_count.add(len(words))
            return vocabulary.encode_words(words)

    docs = documents(spark, [(doc_id, "to be or not to be") for doc_id in range(50)])
    encoded_df = bpe.encode(docs, CountingVocabulary())
    assert len(encoded_df.collect()) == 50
    assert encoded_word_count.value == len({"to", " be", " or", " not", " to"})
    assert (
        "Bucketed: true" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_document_token_ids_have_bounded_chunk_size_and_peak_memory(
    vocabulary, library
):
    texts = ["", *(f"{n} " + "to be or not to be " * 500 for n in range(1000)), ""]
    arrays, _ = bpe._index_pre_tokens(pa.array(texts), character_classes())
    block = blocks.Block(0, {name: pa.array(values) for name, values in arrays.items()})
    words, _, order = bpe._order_words_by_hash(block)
    encoded_words = vocabulary.encode_words(words.take(order))
    payload = bpe._join_cells(encoded_words, [0, len(encoded_words)], bpe._ID_SEPARATOR)
    word_ids = pa.table({"shard": [0], "payload": payload})

    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        ids = bpe.get_document_token_ids(block, word_ids)
        bytes_used = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()
    assert bytes_used < 1.5 * ids.nbytes
    assert max(chunk.nbytes for chunk in ids.chunks) < 2 * SLICE_BYTES
    assert ids.to_pylist() == [
        np.array(library.encode_ordinary(t), TOKEN_ID_DTYPE).tobytes() for t in texts
    ]


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    packed_ids = [
        np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in ([64, 65], [64, 99_999], [])
    ]
    df = spark.createDataFrame(
        enumerate([*packed_ids, None, b"\x40"]), "row long, ids binary"
    )
    decoded = dict(collect_tuples(bpe.decode(df, vocabulary), "row", "decoded"))
    assert decoded == {0: b"ab", 1: None, 2: b"", 3: b"", 4: None}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, vocabulary, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert sorted(collect_tuples(decoded_df, "doc_id", "ids", "decoded")) == [
        (doc_id, b"", b"") for doc_id, _ in rows
    ]
