import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text
from tillbook.llm.training_sample import (
    count_labels,
    collect_training_sample,
    downsample_by_label,
)


def draw(spark, rows, max_rows: int, max_bytes: int, partitions: int = 3):
    rows_with_ids = [(doc_id, text, label) for doc_id, (text, label) in enumerate(rows)]
    labelled_df = documents(spark, rows_with_ids, "lang", partitions=partitions)
    labelled_df = labelled_df.selectExpr("text", "lang AS label")
    counts = count_labels(labelled_df, 2)
    return collect_training_sample(
        downsample_by_label(labelled_df, counts, F.col("text"), max_rows),
        counts,
        max_bytes,
    )


def texts(count: int, label: str) -> list[tuple[str, str]]:
    rng = random.Random(label)
    return [(random_text(rng, 10), label) for _ in range(count)]


def test_downsamples_each_label_to_quota_and_reweights(spark):
    sample = draw(spark, texts(600, "common") + texts(5, "rare") * 3, 80, 10**6)
    assert Counter(sample.labels) == {"common": 40, "rare": 5}
    assert dict(zip(sample.labels, sample.weights)) == {"common": 15, "rare": 3}


def test_enforces_byte_limit_and_skips_oversized_texts(spark):
    oversized = [(f"{n} {'long ' * 400}", "a") for n in range(50)]
    sample = draw(spark, texts(100, "a") + oversized, 1000, 1000)
    sizes = [len(text) + 1 for text in sample.texts.to_pylist()]
    assert 900 < sum(sizes) <= 1000


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = texts(300, "a") + texts(300, "b")
    first = draw(spark, rows, 60, 3000)
    second = draw(spark, rows[::-1], 60, 3000, partitions=7)
    assert first.texts == second.texts


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        draw(spark, [("text", label) for label in "abc"], 10, 1000)
