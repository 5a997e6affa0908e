"""End-to-end tests of the corpus pipeline on sample tables and edge-case rows."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, random_text
from tillbook.llm import queries
from tillbook.sources.scratch import materialize


def collect_stage_outputs(docs, data_dir: str) -> dict[str, list]:
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(docs.sparkSession, docs, data_dir), name)
        outputs[name] = docs.collect()
    return outputs


def write_labels(directory, labels: dict) -> str:
    ids = pa.array(labels.keys(), pa.int64())
    toxic = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": toxic}), directory / "labels.parquet"
    )
    return str(directory)


def test_tokenize_uses_one_python_worker_per_task(spark, tmp_path):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (1, "twice"), (1, "twice"), (None, "no id")],
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert tokens_df._jdf.queryExecution().sparkPlan().toString().count("InArrow") == 1
    assert Counter(tokens_df.collect()) == Counter(
        queries.tokenize_and_verify(docs).collect()
    )


def test_each_stage_produces_expected_output(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    outputs = collect_stage_outputs(queries.read_table(spark, data_dir), data_dir)
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    labels = by_id(data_dir, "labels", "toxic")
    outcomes = Counter(
        (toxic, doc_id in ids["toxicity"]) for doc_id, toxic in labels.items()
    )
    assert outcomes[1, True] <= 0.1 * outcomes[1, False]
    assert outcomes[0, False] <= 0.02 * outcomes[0, True]
    latest_id_by_text = {row.text: row.doc_id for row in sorted(outputs["toxicity"])}
    assert ids["exact_dedup"] == Counter(latest_id_by_text.values())
    assert ids["near_dedup"] < ids["exact_dedup"]
    assert ids["mix_sources"].keys() < ids["near_dedup"].keys()
    assert 1 < max(ids["mix_sources"].values()) <= 3
    assert ids["tokenize"] == ids["mix_sources"]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rng = random.Random(11)
    long_text = random_text(rng, 30_000)
    # "grobnak" is a made-up insult.
    toxic_rows = [(100 + n, f"{random_text(rng, 8)} grobnak.") for n in range(12)]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} more"),
        (None, "without an id"),
    ]
    clean_rows += [(30, "said twice")] * 2
    labels = (
        {n: 1 for n, _ in toxic_rows}
        | {n: 0 for n, _ in clean_rows}
        | {30: None, None: 1}
    )
    data_dir = write_labels(tmp_path, labels)
    docs = documents(
        spark, [(*row, None, None) for row in toxic_rows + clean_rows], "lang", "source"
    )

    outputs = collect_stage_outputs(docs, data_dir)
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}
    assert ids["toxicity"] == Counter(n for n, _ in clean_rows)
    assert ids["toxicity"] - ids["exact_dedup"] == Counter([0, 30])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([21])
    assert ids["near_dedup"] == ids["mix_sources"] == ids["tokenize"]
    for row in outputs["tokenize"]:
        assert (
            row.decoded_sha256
            == hashlib.sha256(dict(clean_rows)[row.doc_id].encode()).hexdigest()
        )


def test_empty_table_produces_no_tokens(spark, tmp_path):
    documents(spark, [], "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, write_labels(tmp_path, {})).collect() == []


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, tmp_path, out, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_increment_stage(name: str):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError
            return docs.selectExpr("doc_id + 1 AS doc_id")

        return name, stage

    def run_and_collect_ids() -> list[int]:
        release = corpus_pipeline.publish_stages(spark, data_dir, out)
        return sorted(row.doc_id for row in release.read("second").collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_increment_stage("first"), make_increment_stage("second")],
    )
    data_dir = write_labels(tmp_path, {})
    pq.write_table(pa.table({"doc_id": [10]}), tmp_path / "documents.parquet")
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    failing_stages.clear()
    assert run_and_collect_ids() == run_and_collect_ids() == [12]
    assert started_stages == ["first", "second", "second"]

    pq.write_table(pa.table({"doc_id": [20, 30]}), tmp_path / "documents.parquet")
    assert run_and_collect_ids() == [22, 32]
    assert started_stages[3:] == ["first", "second"]
