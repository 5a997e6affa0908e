import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillbook.llm.rans import CorruptBlockError, FrequencyTable
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.vocabulary import TOKEN_ID_DTYPE, JsonVocabulary, get_tokenizer_path

END_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return JsonVocabulary.read(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 8000),
        *(random_text(rng, 150) for _ in range(60)),
    ]
    rows = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        (900, "twice"),
        (900, "twice"),
    ]
    rows.append((None, "no id"))
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs = documents(spark, rows)
    write_token_files(
        docs, path, vocabulary, END_TOKEN_ID, block_tokens=3000, file_tokens=20_000
    )
    return rows, path


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 5000), st.integers(1, 70_000), st.integers(0, 99))
def test_block_encoding_round_trips(count, alphabet_size, seed):
    symbols = (np.random.default_rng(seed).zipf(1.3, count) % alphabet_size).astype(
        TOKEN_ID_DTYPE
    )
    table = FrequencyTable.from_counts(np.bincount(symbols))
    assert np.array_equal(table.decode(*table.encode(symbols), count), symbols)


def test_encoded_block_size_is_close_to_entropy():
    symbols = (np.random.default_rng(0).zipf(1.2, 300_000) % 5000).astype(
        TOKEN_ID_DTYPE
    )
    counts = np.bincount(symbols)
    states, stream = FrequencyTable.from_counts(counts).encode(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert len(states) > 100 and states.nbytes + stream.nbytes < 1.02 * entropy_bytes


def test_rejects_truncated_stream():
    symbols = np.arange(3000, dtype=TOKEN_ID_DTYPE) % 50
    table = FrequencyTable.from_counts(np.bincount(symbols))
    states, stream = table.encode(symbols)
    with pytest.raises(CorruptBlockError):
        table.decode(states, stream[:-1], len(symbols))


def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, written):
    rows, path = written
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    result = read_token_files(spark, path).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, TOKEN_ID_DTYPE)) for row in result
    ) == Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID)
        for n, text in rows
    )
    assert [row.doc_id for row in result] == [None, *sorted(n for n, _ in rows[:-1])]
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]

    files = sorted(Path(path, "blocks").glob("*.parquet"))
    block_offsets = [
        n for file in files for n in pq.read_table(file)["first_token"].to_pylist()
    ]
    assert (
        len(files) > 1
        and len(block_offsets) > 5
        and block_offsets == sorted(block_offsets)
    )


def test_range_read_returns_only_overlapping_documents(spark, written):
    all_rows = read_token_files(spark, written[1]).collect()
    expected = {
        r.start for r in all_rows if r.start < 3000 and r.start + r.n_tokens > 900
    }
    range_df = read_token_files(spark, written[1], range(900, 3000))
    assert {row.start for row in range_df.collect()} == expected


def test_rejects_corrupt_block(spark, written, tmp_path):
    # Simulate corruption by reversing the document IDs within each block.
    corrupt_df = spark.read.parquet(f"{written[1]}/blocks").withColumn(
        "doc_ids", F.reverse("doc_ids")
    )
    corrupt_df.write.parquet(str(tmp_path / "blocks"))
    (tmp_path / "table.json").write_text(Path(written[1], "table.json").read_text())
    with pytest.raises(PythonException, match="wrong checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips(spark, vocabulary, out):
    write_token_files(documents(spark, []), out, vocabulary, END_TOKEN_ID)
    assert read_token_files(spark, out).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        JsonVocabulary.read(get_tokenizer_path("word_bpe_49k.json"))
