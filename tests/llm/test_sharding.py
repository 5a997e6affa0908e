import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillbook.llm import sharding
from tillbook.llm.frames import text


def brute_force_min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest achievable maximum shard size by trying every split point."""
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(max(best[i], end - prefix_sums[i]) for i in range(j + 1))
            for j, end in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize("shards, copies", [(1, 0), (7, 0), (16, 150)])
def test_minimizes_max_shard_size(spark, as_if_large, monkeypatch, shards, copies):
    monkeypatch.setattr(sharding, "GROUPS_PER_PAGE", 3)
    rng = random.Random(shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 120)) for _ in range(250)),
    ]
    rows = [
        *enumerate(texts + [random_text(rng, 60)] * copies),
        (4, "one"),
        (None, "one"),
    ]
    sharded_df = sharding.assign_shards(documents(spark, rows), shards)
    result = (
        sharded_df.withColumn("hash", F.xxhash64(text()))
        .orderBy("shard", "slot")
        .collect()
    )

    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in result)
    assert [row.hash for row in result] == sorted(row.hash for row in result)
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in result:
        group_sizes[row.hash, row.shard] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({text or "" for _, text in rows})
    assert max(shard_sizes.values()) == brute_force_min_max_shard_size(
        list(group_sizes.values()), shards
    )
    assert list(slots_by_shard) == list(range(shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_write_shards_preserves_extra_columns(spark, out):
    written_df = sharding.write_shards(
        documents(spark, [(1, "a"), (2, "a"), (3, "bb")]), out, 16
    )
    rows = {row.doc_id: row for row in written_df.collect()}
    assert {rows[1].shard, rows[3].shard} == {0, 1} and rows[1].shard == rows[2].shard
    assert [rows[n].slot for n in (1, 2, 3)] == [0, 1, 0]
    assert rows[1]["row"] == rows[1]["a.b"] == "extra"


def test_handles_empty_table(spark, out):
    assert sharding.write_shards(documents(spark, []), out, 4).collect() == []
