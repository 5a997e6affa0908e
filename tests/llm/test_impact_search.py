import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_tuples
from tillbook.llm import impact_search
from tillbook.llm.arrays import deserialize_arrays
from tillbook.llm.impact_search import (
    IndexShard,
    build_index,
    search,
    quantize_embedding,
)


def table(spark, rows):
    rows = [(vec_id, vector, "extra", "extra") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id long, vector array<long>, score string, lane string"
    )


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread, k", [(2, 3), (100, 5), (10**8, 1)])
def test_search_matches_brute_force(spark, monkeypatch, spread, k):
    monkeypatch.setattr(impact_search, "SHARD_VECTORS", 250)
    monkeypatch.setattr(impact_search, "_QUERIES_PER_TASK", 40)
    monkeypatch.setattr(impact_search, "_QUERIES_PER_BLOCK", 16)
    vectors = (
        np.random.default_rng(k).integers(-spread, spread + 1, (1000, 12)).tolist()
    )
    vectors += [vectors[0]] * 500 + [[0] * 12, [], [spread], [1] * 20]
    rows = [*enumerate(vectors), (20, vectors[20])]
    queries = rows[:1500:20] + rows[-5:-1]
    invalid_rows = [(None, [1]), (7000, None), (7001, [1, None])]
    index = build_index(table(spark, rows + invalid_rows).coalesce(2))
    result_df = search(index, table(spark, queries + queries[:1] + invalid_rows), k)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, queries, k
    )


def test_queries_terminate_early_with_few_candidates_to_rescore(spark):
    vectors = (np.random.default_rng(0).normal(size=(3000, 32)) * 40).astype(int)
    (serialized_shard,) = build_index(
        table(spark, enumerate(vectors.tolist())).coalesce(1)
    ).first()
    shard = IndexShard(deserialize_arrays(pa.scalar(serialized_shard)))
    shard.stages[-1] = None
    candidates = dict(
        shard.possible_members(vectors[:50], np.arange(50), np.full(50, -np.inf), 5)
    )
    assert len(candidates) == 50 and max(map(len, candidates.values())) <= 80


@pytest.mark.parametrize("rows", [[], [(1, [3])], [(1, [0]), (2, [0]), (3, [])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    result_df = search(build_index(table(spark, rows)), table(spark, rows), 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, rows, 5)


def test_quantize_embedding_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [-math.inf], [1e30]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = collect_tuples(
        df.select(quantize_embedding("embedding", 256).alias("vector")), "vector"
    )
    assert actual == [([128, -1],), ([],), *[(None,)] * 5]
