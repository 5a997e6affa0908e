import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_tuples, words
from tillbook.llm.model_files import load_model, save_model
from tillbook.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Synthetic vocabulary: made-up insults and benign filler words.
TOXIC_WORDS = ["grobnak", "skrell", "vurgish", "vurgling", "vurgest"]
BENIGN_WORDS = words(random.Random(4), 400, "abcdefhilmnoptuwy")


def sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(rng.choices(BENIGN_WORDS, k=rng.randint(3, 9))) + "."
        for _ in range(count)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(5), [], []
    for n in range(500):
        text = sentences(rng, rng.randint(1, 12))
        if n % 6 == 0:
            text.insert(
                rng.randrange(len(text)),
                f"{rng.choice(TOXIC_WORDS)} {sentences(rng, 1)[0]}",
            )
        if n % 18 == 0:
            text.append(f"{sentences(rng, 1)[0][:-1]} zazzock.")
        rows.append((n, " ".join(text)))
        labels.append((n, int(n % 6 == 0)))
    rows += [*enumerate(EDGE_CASE_TEXTS, 600), rows[0], (None, "no id")]
    labels += [(0, 0), (600, 1), (601, 0), (602, None), (None, 1), (9999, 1)]
    return fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    text = f"İÏİ {BENIGN_WORDS[0]}.\n{BENIGN_WORDS[1]} GROBNAK {BENIGN_WORDS[2]}! {BENIGN_WORDS[3]} again."
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    (flagged,) = row.sentences
    assert (
        flagged.text
        == text[flagged.start : flagged.stop]
        == f"{BENIGN_WORDS[1]} GROBNAK {BENIGN_WORDS[2]}!"
    )
    assert 0.9 < flagged.score <= row.score <= 1 and row.label == "extra"


def test_learns_toxic_word_that_only_cooccurs_with_others(spark, model):
    assert (
        score_toxicity(documents(spark, [(1, "a zazzock")]), model).first().score > 0.9
    )


def test_document_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = " ".join(sentences(random.Random(6), 5000))
    rows = [
        (1, long_text),
        (2, f"{long_text} skrell"),
        (3, "a new vurgoid ending"),
        *enumerate(EDGE_CASE_TEXTS, 9),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "grobnak")])
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert sorted(n for (n,) in collect_tuples(filtered_df, "doc_id")) == [
        1,
        1,
        *range(9, 9 + len(EDGE_CASE_TEXTS)),
    ]


def test_texts_without_words_get_baseline_leak_score(spark, model):
    scored_df = score_toxicity(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS[:4]))), model
    )
    ((score,),) = set(collect_tuples(scored_df, "score"))
    assert 0 < score < 0.05


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1)]])
def test_model_with_too_few_labels_flags_no_sentences(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    assert all(
        0 <= r.score <= 1 and not r.sentences
        for r in score_toxicity(docs, model).collect()
    )


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_save_and_load_preserves_scores(spark, model, out):
    save_model(spark, model, out)
    docs = documents(spark, [(1, "a skrell")])
    loaded_model = load_model(spark, ToxicityModel, out)
    assert (
        score_toxicity(docs, loaded_model).collect()
        == score_toxicity(docs, model).collect()
    )
