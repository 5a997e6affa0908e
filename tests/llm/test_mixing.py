import random
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_tuples
from tillbook.llm import mixing
from tillbook.llm.queries import plan_default_mix


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size.

    The excess is redistributed among uncapped sources until no target exceeds its cap.
    """
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    doc_counts = {"": 30, "B": 4, "a": 600, "é": 60, "￿": 25, "🙂": 90, None: 50}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    records = [(random_text(rng, rng.randint(1, 40)), source) for source in sources]
    records += [(text, "a") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    return [(doc_id, *record) for doc_id, record in enumerate(records)]


def test_each_source_is_within_half_a_document_of_target(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", 5)
    docs = documents(spark, rows, "source")
    plan = plan_default_mix(docs)
    report = {row.doc_id: row for row in plan.report().collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        assert (
            report[doc_id].size == len((text or "").encode().split())
            and report[doc_id].copies <= 3
        )
        sizes[source] += report[doc_id].size
        sampled_sizes[source] += report[doc_id].size * report[doc_id].copies
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    targets = reference_mix_targets(
        sizes, {s: i % 3 + 1 for i, s in enumerate(sorted_sources)}, sizes.total(), 3
    )
    assert targets["B"] == 3 * sizes["B"] and targets["a"] < sizes["a"]
    for doc_id, _, source in rows:
        assert report[doc_id].source_size == sizes[source]
        assert report[doc_id].target == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= 20.5

    mixed_df = plan.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_tuples(mixed_df, "doc_id")) == +Counter(
        {(doc_id,): r.copies for doc_id, r in report.items()}
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_smaller_mix_is_subset_of_larger_mix(spark, as_if_large, rows):
    edge_cases = [rows[40], (None, "no id", "a"), (9000, "word " * 50_000, "B")]
    docs = documents(spark, rows + edge_cases, "source")
    weights = [("a", 1.0), ("a", 1.0), (None, 1.0), ("é", None), ("absent", 5.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    plan = mixing.plan_mix(docs, weights, budgets=[0.02, 0.1, 9], max_epochs=1.5)
    small, medium, large = (
        Counter(collect_tuples(plan.apply(docs, budget), "doc_id", "source"))
        for budget in plan.budgets
    )
    assert small < medium < large
    assert {source for _, source in large} == {"a", None}
    assert max(copies for (doc_id, _), copies in large.items() if doc_id != 40) == 2


def test_handles_empty_input(spark):
    docs = documents(spark, [], "source")
    assert plan_default_mix(docs).apply(docs).collect() == []
