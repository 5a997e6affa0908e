import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_tuples
from tillbook.llm.language_id import (
    FtrlParams,
    LanguageModel,
    fit_temperature,
    fit_language_id,
    identify_language,
)
from tillbook.llm.model_files import load_model, save_model
from tillbook.llm.training_sample import (
    count_labels,
    collect_training_sample,
    downsample_by_label,
)

# Synthetic languages, distinguished by their letter frequencies.
ALPHABETS = {"aa": "aaeeiklmnnrst", "bb": "aeiooprrsstuu", "cc": "аеиклмнор"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (n, random_text(rng, 40, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 60)
    ]
    edge_cases = [
        (500 + n, text, None if n % 2 else "aa")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return documents(spark, [*rows, *edge_cases, rows[0], (None, *rows[1][1:])], "lang")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_id(labelled)


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    rng = random.Random(8)
    word_counts = [20] * 30 + [1] * 300 + [30_000]
    rows = [
        (n, random_text(rng, n, ALPHABETS[lang]).upper(), lang)
        for n in word_counts
        for lang in ALPHABETS
    ]
    predictions = identify_language(documents(spark, rows, "lang"), model).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9
        for row in predictions
        if row.doc_id > 1
    )
    single_word_rows = [row for row in predictions if row.doc_id == 1]
    accuracy = np.mean([row.lang_pred == row.lang for row in single_word_rows])
    assert (
        accuracy > 0.9
        and abs(np.mean([row.score for row in single_word_rows]) - accuracy) < 0.06
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [(None, text) for text in (*EDGE_CASE_TEXTS[:4], "12 + ５ 🙂")]
    )
    assert (
        collect_tuples(identify_language(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 5
    )


def test_stronger_l1_penalty_yields_sparser_model(labelled, model):
    assert (
        0
        < len(fit_language_id(labelled, ftrl=FtrlParams(l1=0.5)).features)
        < len(model.features) / 3
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_training_sample_respects_row_and_byte_limits(labelled):
    df = labelled.select("text", F.col("lang").alias("label")).dropna()
    label_counts = count_labels(df, 3)
    downsampled_df = downsample_by_label(df, label_counts, F.col("text"), most_rows=60)
    sample = collect_training_sample(downsampled_df, label_counts, most_bytes=6000)
    assert downsampled_df.count() == 60 and set(sample.labels) == set(ALPHABETS)
    assert sum(len(text.encode()) for text in sample.texts.to_pylist()) <= 6000
    assert sample.weights.sum() == pytest.approx(df.count())


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang")
    model = fit_language_id(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert collect_tuples(
        identify_language(documents(spark, [(1, "a")]), model), "lang_pred"
    ) == [("und",)]


def test_save_and_load_preserves_predictions(spark, model, out):
    save_model(spark, model, out)
    docs = documents(spark, [(1, "rise")])
    loaded_model = load_model(spark, LanguageModel, out)
    assert (
        identify_language(docs, loaded_model).collect()
        == identify_language(docs, model).collect()
    )
