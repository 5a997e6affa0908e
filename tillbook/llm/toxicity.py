"""Sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is. A logistic model over words and word prefixes gives
each sentence a probability, and the document probability is their noisy-OR:

    P(toxic) = 1 - (1 - leak) * product(1 - p(sentence))

Fitting this to document labels identifies the toxic sentences without any sentence-level labels
(multiple-instance learning). The leak term absorbs toxic labels that no sentence explains. Weights
are sparse and non-negative, and a sentence with no weighted features has probability 0, so benign
text can neither dilute a toxic sentence nor accumulate into a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
    unique_with_counts,
)
from tillbook.llm.characters import (
    LETTER,
    NUMBER,
    SPACE,
    classify_bytes,
    character_classes,
)
from tillbook.llm.frames import (
    arrow_schema,
    pack_row_struct,
    doc_id,
    checkpoint_and_free_shuffles,
    valid_utf8_text,
    unpack_row_struct,
)
from tillbook.llm.training_sample import (
    TrainingSample,
    count_labels,
    collect_training_sample,
    downsample_by_label,
)
from tillbook.llm.words import hash_spans, find_true_runs

# Prefix lengths in bytes. Prefix features let a weight generalize to a word's other inflections.
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)

# A feature must occur in at least two toxic documents and reach this G statistic (p < 0.001).
_MIN_G_STATISTIC = 10.8

# Features well above this G statistic get this prior weight, which the labels can override.
_CONVINCING_EVIDENCE = 40.0
_CONVINCED_WEIGHT = 3.0

_STEPS = 400
_STEP_SIZE = 0.15
_FIRST_WEIGHT = 2.0
_FIRST_LEAK = -5.0

# Fixed intercept of the sentence model, in log-odds.
_BIAS = -4.0

_RESULT_SCHEMA = "score double, sentences array<struct<start int, stop int, score double, text string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their contributions to a sentence's log-odds, and the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 12_000,
    max_bytes: int = 24 * 2**20,
    sparsity: float = 6.0,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` and the ``doc_id`` and ``toxic`` columns of ``labels``.

    Training uses a hash-based sample of at most ``max_rows`` labelled documents and ``max_bytes``
    of untruncated text, split evenly between classes and reweighted to the true class proportions.
    Null labels and labels with no matching document are ignored, and a document with conflicting
    labels counts as toxic. If either class has no examples, the model flags nothing as toxic.
    """
    labelled = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("label")
    ).dropna()
    labelled = labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = checkpoint_and_free_shuffles(
        labelled.join(docs.select(doc_id()), "doc_id", "left_semi"), "labels"
    )
    label_counts = count_labels(labelled, 2)
    sampled_labels = F.broadcast(
        downsample_by_label(labelled, label_counts, F.col("doc_id"), max_rows)
    )
    texts = docs.select(doc_id(), valid_utf8_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = collect_training_sample(texts, label_counts, max_bytes)
    if len(set(sample.labels)) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), _FIRST_LEAK)
    features, g_statistics = _select_features(sample)
    # One sentence can explain a label, so the likelihood alone would overfit rare words and ignore
    # insults that always co-occur with others. A prior based on the G statistic corrects both.
    prior_weights = _CONVINCED_WEIGHT * _sigmoid(
        (g_statistics - _CONVINCING_EVIDENCE) / 4
    )
    return _fit_noisy_or(
        sample, features, prior_weights, penalty=(sparsity / g_statistics) ** 3
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, sentence_threshold: float = 0.3
) -> DataFrame:
    """Add each document's toxicity ``score`` and its flagged ``sentences``.

    A sentence is flagged if its own score reaches the threshold, and is returned with its character
    range, score and text. Null, empty or wordless text gets the leak probability. Rows are scored
    independently, so duplicate rows and null ids need no special handling and there is no shuffle.
    """
    scored = pack_row_struct(docs, verdict=_toxicity_column(model, sentence_threshold))
    return unpack_row_struct(scored.select("row", "verdict.*"), "score", "sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.where(
        _toxicity_column(model, sentence_threshold=np.inf)["score"] < threshold
    )


def _toxicity_column(model: ToxicityModel, sentence_threshold: float) -> Column:
    classes = character_classes()
    result_type = pa.struct(arrow_schema(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _score_texts(texts[batch_slice], model, classes, sentence_threshold)
            for batch_slice in slice_by_bytes(texts)
        )
        return pa.array([result for batch in batches for result in batch], result_type)

    return score_udf(valid_utf8_text())


class _ParsedSentences(NamedTuple):
    """A batch of texts split into sentences and words, with the features of each distinct word."""

    content: np.ndarray
    edges: np.ndarray
    text_of_sentence: np.ndarray
    sentence_starts: np.ndarray
    sentence_stops: np.ndarray
    sentence_of_token: np.ndarray
    word_of_token: np.ndarray
    word_of_feature: np.ndarray
    features: np.ndarray

    def occurrences(self, feature_index: pd.Index | None = None) -> pd.DataFrame:
        """List each ``feature`` occurrence by ``sentence``, as a hash or ``feature_index`` position."""
        features = pd.DataFrame(
            {"word": self.word_of_feature, "feature": self.features}
        )
        if feature_index is not None:
            features["feature"] = feature_index.get_indexer(self.features)
            features = features[features["feature"] >= 0]
        has_feature = np.isin(self.word_of_token, features["word"])
        tokens = {
            "word": self.word_of_token[has_feature],
            "sentence": self.sentence_of_token[has_feature],
        }
        return pd.DataFrame(tokens).merge(features, on="word")


def _parse_sentences(texts: pa.Array, classes: np.ndarray) -> _ParsedSentences:
    """Parse sentences, splitting at newlines and at ``.``, ``!`` or ``?`` before whitespace."""
    content, text_offsets = flatten(pc.utf8_lower(texts))
    byte_classes = classify_bytes(content, classes)
    is_boundary = content == ord("\n")
    is_boundary[1:] |= np.isin(content[:-1], list(b".!?"), kind="sort") & (
        byte_classes[1:] == SPACE
    )
    boundaries = np.sort(np.concatenate([np.flatnonzero(is_boundary), text_offsets]))

    starts, stops = find_true_runs(
        (byte_classes == LETTER) | (byte_classes == NUMBER), text_offsets
    )
    token_offsets = np.searchsorted(starts, boundaries)
    non_empty = np.flatnonzero(np.diff(token_offsets))
    sentence_starts = starts[token_offsets[non_empty]]

    word_of_token, word_hashes = pd.factorize(hash_spans(content, starts, stops))
    representative_tokens = np.empty(len(word_hashes), np.intp)
    representative_tokens[word_of_token] = np.arange(len(starts))
    starts, lengths = (
        starts[representative_tokens],
        (stops - starts)[representative_tokens],
    )
    word_of_feature = [np.arange(len(word_hashes))]
    features = [word_hashes]
    for prefix_length in _STEM_BYTES:
        eligible_words = np.flatnonzero(lengths >= prefix_length)
        word_of_feature.append(eligible_words)
        features.append(
            ~hash_spans(
                content, starts[eligible_words], starts[eligible_words] + prefix_length
            )
        )
    return _ParsedSentences(
        content,
        text_offsets,
        np.searchsorted(text_offsets, sentence_starts, side="right") - 1,
        sentence_starts,
        boundaries[non_empty + 1],
        offsets_to_parent_indices(
            np.append(token_offsets[non_empty], len(word_of_token))
        ),
        word_of_token,
        np.concatenate(word_of_feature),
        np.concatenate(features),
    )


def _parse_in_batches(texts: pa.Array) -> Iterator[tuple[int, _ParsedSentences]]:
    for batch_slice in slice_by_bytes(texts):
        yield batch_slice.start, _parse_sentences(
            texts[batch_slice], character_classes()
        )


def _count_features_by_text(
    texts: pa.Array, feature_index: pd.Index | None = None
) -> Iterator[pd.DataFrame]:
    """Yield the ``count`` of each ``feature`` in each ``text``, one batch at a time."""
    for _, parsed in _parse_in_batches(texts):
        occurrences = parsed.occurrences(feature_index)
        occurrences["text"] = parsed.text_of_sentence[occurrences["sentence"]]
        yield occurrences.value_counts(["text", "feature"], sort=False).reset_index()


def _select_features(sample: TrainingSample) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic texts, and their G statistics."""
    toxic = sample.texts.filter(sample.labels)
    clean = sample.texts.filter(~sample.labels)
    hashes, doc_frequencies = unique_with_counts(
        np.concatenate([counts["feature"] for counts in _count_features_by_text(toxic)])
    )
    candidates = pd.Index(hashes[doc_frequencies >= 2])

    # Sublinear term frequency: repeats within a text are weaker evidence than uses across texts.
    observed = np.zeros((2, len(candidates)))
    for class_observed, class_texts in zip(observed, (toxic, clean)):
        for counts in _count_features_by_text(class_texts, candidates):
            class_observed += np.bincount(
                counts["feature"], 1 + np.log(counts["count"]), len(candidates)
            )
    class_bytes = np.array([[toxic.nbytes], [clean.nbytes]])
    expected = observed.sum(axis=0) * class_bytes / class_bytes.sum()
    g_statistics = 2 * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(
        axis=0
    )
    is_significant = (observed[0] > expected[0]) & (g_statistics >= _MIN_G_STATISTIC)
    return candidates.to_numpy()[is_significant], g_statistics[is_significant]


def _fit_noisy_or(
    sample: TrainingSample,
    features: np.ndarray,
    prior_weights: np.ndarray,
    penalty: np.ndarray,
) -> ToxicityModel:
    """Maximize the likelihood of the labels using projected Adam.

    Each weight is L1-regularized toward its value in ``prior_weights``, with strength ``penalty``.
    """
    feature_index = pd.Index(features)
    text_ids = []
    sentence_ids = []
    feature_ids = []
    sentence_offset = 0
    for text_offset, parsed in _parse_in_batches(sample.texts):
        occurrences = parsed.occurrences(feature_index)
        text_ids.append(text_offset + parsed.text_of_sentence)
        sentence_ids.append(sentence_offset + occurrences["sentence"].to_numpy())
        feature_ids.append(occurrences["feature"].to_numpy())
        sentence_offset += len(parsed.text_of_sentence)
    text_ids = np.concatenate(text_ids)
    feature_ids = np.concatenate(feature_ids)
    num_texts = len(sample.texts)
    active_sentences, sentence_ids = np.unique(
        np.concatenate(sentence_ids), return_inverse=True
    )
    text_ids = text_ids[active_sentences]
    sample_weights = sample.weights / sample.weights.mean()

    params = np.append(_FIRST_LEAK, np.full(len(features), _FIRST_WEIGHT))
    leak, weights = params[:1], params[1:]
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        weight_sums = np.bincount(
            sentence_ids, weights[feature_ids], len(active_sentences)
        )
        text_hazards = _hazard(leak) + np.bincount(
            text_ids, _sentence_hazard(weight_sums), num_texts
        )
        grad_hazards = sample_weights * np.where(
            sample.labels, np.exp(-text_hazards) / np.expm1(-text_hazards), 1
        )
        grad_sums = grad_hazards[text_ids] * _sigmoid(_BIAS + weight_sums)
        grad_weights = np.bincount(feature_ids, grad_sums[sentence_ids], len(features))
        grad_weights = grad_weights + np.where(
            weights < prior_weights, -penalty, penalty
        )
        gradient = np.append(grad_hazards.sum() * _sigmoid(leak), grad_weights)

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
        weights.clip(min=0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak.item())


def _score_texts(
    texts: pa.Array, model: ToxicityModel, classes: np.ndarray, threshold: float
) -> list:
    parsed = _parse_sentences(texts, classes)
    occurrences = parsed.occurrences(pd.Index(model.features))
    weights = model.weights[occurrences["feature"]]
    num_sentences = len(parsed.text_of_sentence)
    sentence_hazards = _sentence_hazard(
        np.bincount(occurrences["sentence"], weights, num_sentences)
    )
    text_hazards = _hazard(model.leak) + np.bincount(
        parsed.text_of_sentence, sentence_hazards, len(texts)
    )
    results = [
        {"score": score, "sentences": []}
        for score in (-np.expm1(-text_hazards)).tolist()
    ]

    # Lowercasing preserves the character count, but not always the byte count.
    char_offsets = lengths_to_offsets((parsed.content & 0xC0) != 0x80)
    scores = -np.expm1(-sentence_hazards)
    original_texts = texts.to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(scores >= threshold):
        text_id = parsed.text_of_sentence[i]
        byte_span = [parsed.sentence_starts[i], parsed.sentence_stops[i]]
        start, stop = char_offsets[byte_span] - char_offsets[parsed.edges[text_id]]
        results[text_id]["sentences"].append(
            (start, stop, scores[i], original_texts[text_id][start:stop])
        )
    return results


def _hazard(logits):
    """Return ``-log(1 - p)`` (softplus of the logits), which turns a noisy-OR into a sum."""
    return np.logaddexp(0, logits)


def _sentence_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard from its summed feature weights; exactly 0 if it has none."""
    return _hazard(_BIAS + weight_sums) - _hazard(_BIAS)


def _sigmoid(logits):
    return -np.expm1(-_hazard(logits))
