from collections import Counter

from tests.llm.corpus import documents, collect_tuples
from tillbook.llm.digest_index import DigestIndex, text_digest

LONG_TEXT = "long " * 100_000
FIRST = [
    (1, "a"),
    (5, "a"),
    (5, "a"),
    (None, "a"),
    (2, "A"),
    (3, None),
    (4, ""),
    (None, "b"),
]
FIRST += [(6, LONG_TEXT), (7, LONG_TEXT + ".")]
SECOND_BATCH = [(9, "a"), (8, "new"), (0, "new"), (2, "A")]


def collect_dedup_decisions(index, spark, rows, batch_id) -> Counter:
    decisions_df = index.ingest(documents(spark, rows), batch_id)
    return Counter(
        collect_tuples(decisions_df, "doc_id", "keep_id", "group_size", "kept")
    )


def test_ingest_keeps_largest_id_from_earliest_batch(spark, as_if_large, out):
    assert collect_dedup_decisions(
        DigestIndex(spark, out, buckets=4), spark, FIRST, "first"
    ) == Counter(
        [
            (1, 5, 4, False),
            (5, 5, 4, True),
            (5, 5, 4, False),
            (None, 5, 4, False),
            (2, 2, 1, True),
        ]
        + [(3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)]
        + [(6, 6, 1, True), (7, 7, 1, True)]
    )
    reopened = DigestIndex(spark, out, buckets=99)
    expected = Counter(
        [(9, 5, 1, False), (8, 8, 2, True), (0, 8, 2, False), (2, 2, 1, False)]
    )
    assert collect_dedup_decisions(reopened, spark, SECOND_BATCH, "second") == expected
    assert collect_dedup_decisions(reopened, spark, SECOND_BATCH, "second") == expected
    assert (reopened.buckets, reopened.entries().count()) == (4, 7)

    unseen_df = reopened.unseen(
        documents(spark, SECOND_BATCH).select(text_digest().alias("digest"))
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1

    compacted = reopened.compact_into(f"{out} it's compact", buckets=2)
    assert len(compacted.entries().inputFiles()) <= 2
    assert sorted(compacted.entries().collect()) == sorted(reopened.entries().collect())


def test_deduplicate_preserves_input_columns(spark, out):
    docs = documents(spark, FIRST)
    deduped_df = DigestIndex(spark, out).deduplicate(docs, "first")
    assert deduped_df.columns == docs.columns
    assert Counter(collect_tuples(deduped_df, "doc_id", "text")) == Counter(
        [(5, "a"), (2, "A"), *FIRST[6:]]
    )


def test_handles_empty_batch(spark, out):
    assert not collect_dedup_decisions(DigestIndex(spark, out), spark, [], "nothing")
