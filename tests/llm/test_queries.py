"""Tests for the predefined queries against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import by_id
from tillbook.llm import queries


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "nearest", "near"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    db = duckdb.connect()
    for table in ("documents", "embeddings"):
        db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result_df = query(spark, data_dir)
    cursor = db.execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert Counter(map(tuple, result_df.collect())) == Counter(cursor.fetchall())


def test_tokenizers_agree_and_texts_round_trip(spark, data_dir):
    texts = by_id(data_dir, "documents", "text")
    encoded = {
        row.doc_id: row for row in queries.bpe_round_trip(spark, data_dir).collect()
    }
    stored = {
        row.doc_id: row
        for row in queries.token_file_round_trip(spark, data_dir).collect()
    }
    offset = 0
    for doc_id, text in sorted(texts.items()):
        assert (
            encoded[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        )
        assert (stored[doc_id].start, stored[doc_id].n_tokens) == (
            offset,
            encoded[doc_id].n_tokens + 1,
        )
        offset += stored[doc_id].n_tokens


def test_shard_sizes_are_balanced(spark, data_dir):
    texts = by_id(data_dir, "documents", "text")
    shard_sizes = Counter()
    for row in queries.balanced_shards(spark, data_dir).collect():
        assert row.text_crc32 == zlib.crc32(texts.pop(row.doc_id).encode())
        shard_sizes[row.shard] += row.size
    assert (
        not texts
        and len(shard_sizes) == 16
        and max(shard_sizes.values()) < 1.2 * min(shard_sizes.values())
    )


def test_toxicity_precision_and_recall_on_held_out_set(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = by_id(data_dir, "labels", "toxic")
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[r.doc_id], r.predicted) for r in scored if r.doc_id in labels
    )
    # About 1% of the labels are incorrect, so neither recall nor precision can reach 1.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_language_accuracy_on_held_out_set(spark, data_dir):
    languages = by_id(data_dir, "documents", "lang")
    predictions = (
        queries.language_predictions(spark, data_dir).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
