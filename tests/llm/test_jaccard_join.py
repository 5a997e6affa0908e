import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    collect_tuples,
    words,
)
from tillbook.llm import blocks, jaccard_join
from tillbook.llm.jaccard_cell import build_bitmap
from tillbook.llm.jaccard_join import drop_near_duplicates, similarity_components


def shingle_set(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[i : i + width]) for i in starts}


def brute_force_components(rows, width, threshold) -> Counter:
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    labels, min_similarity = {doc_id: doc_id for doc_id, _ in shingle_sets}, Fraction(
        str(threshold)
    )
    for (a, x), (b, y) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if (
            labels[a] != labels[b]
            and (overlap := len(x & y))
            and overlap >= min_similarity * len(x | y)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Build a corpus with exact duplicates and near duplicates above and below the threshold.

    Also includes a chain of similar documents that spans several size bands.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo",
        "two one",
        "É a b",
        "é a b",
    ]
    for size in (8, 30, 60, 130, 3000):
        base = random_text(rng, size)
        texts += [
            base,
            base.upper(),
            *(replace_random_words(rng, base, 1 + n * size // 150) for n in range(6)),
        ]
    common_text = random_text(rng, 100)
    suffix_words = words(rng, 6)
    texts += [
        replace_random_words(rng, common_text, rng.randint(0, 3)) for _ in range(90)
    ]
    texts += [
        " ".join([common_text, *rng.choices(suffix_words, k=rng.randint(4, 20))])
        for _ in range(60)
    ]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[n : 50 + 3 * n]) for n in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, texts[3]), (4, common_text), (None, common_text)]


@pytest.mark.parametrize("width, threshold, part_sets", [(3, 0.9, 12), (5, 0.8, 1024)])
def test_components_match_brute_force(spark, monkeypatch, width, threshold, part_sets):
    monkeypatch.setattr(jaccard_join, "PART_SETS", part_sets)
    monkeypatch.setattr(jaccard_join, "_PAIRED_PART_FACTOR", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(blocks, "_FEWEST_KEYS_PER_SHARD", 1)
    rows = make_near_duplicate_corpus(random.Random(width))
    result_df = similarity_components(
        documents(spark, rows), shingle_words=width, threshold=threshold
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_components(
        rows, width, threshold
    )


def test_link_counts_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 20)
    monkeypatch.setattr(jaccard_join, "_PAIRED_PART_FACTOR", 2)
    rows = make_near_duplicate_corpus(random.Random(2))
    shingle_sets = [
        set() if doc_id is None else shingle_set(text, 5) for doc_id, text in rows
    ]
    link_counts = Counter()
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(x & y)) and 5 * overlap >= 4 * len(x | y):
            link_counts.update((a, b))
    result_df = similarity_components(documents(spark, rows), count_links=True)
    expected = Counter(
        (doc_id, link_counts[position]) for position, (doc_id, _) in enumerate(rows)
    )
    assert Counter(collect_tuples(result_df, "doc_id", "n_links")) == expected


def test_finds_links_across_partitions_of_oversized_tile(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 6)
    monkeypatch.setattr(jaccard_join, "_PAIRED_PART_FACTOR", 1)
    rng = random.Random(9)
    vocabulary = words(rng, 40)
    samples = [rng.sample(vocabulary, 20) for _ in range(80)]
    rows = list(
        enumerate(" ".join(sample[:size]) for size in (20, 18) for sample in samples)
    )
    result_df = similarity_components(
        documents(spark, rows), shingle_words=1, threshold=0.9
    )
    assert sorted(collect_tuples(result_df, "doc_id", "component_id")) == [
        (n, n % 80) for n in range(160)
    ]


@given(*[st.sets(st.integers(0, 300))] * 2)
def test_bitmap_hamming_distance_is_at_most_symmetric_difference(a, b):
    x, y = (build_bitmap(np.array(sorted(values), np.uint64), 64) for values in (a, b))
    assert np.bitwise_count(x ^ y).sum() <= len(a ^ b)


def test_keeps_one_document_per_component(spark):
    text = random_text(random.Random(1), 60)
    rows = [
        (2, text),
        (2, text),
        (5, f"{text} more"),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(collect_tuples(deduped_df, "doc_id", "text")) == Counter(
        [rows[0], *rows[3:]]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert (
        similarity_components(documents(spark, []), count_links=count_links).collect()
        == []
    )
