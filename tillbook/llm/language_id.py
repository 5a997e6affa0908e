"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. Weights are learned by
follow-the-regularised-leader (FTRL, McMahan et al. 2013) with an elastic-net penalty, which leaves
most of them exactly zero. Probabilities are then calibrated by temperature scaling on held-out
texts (Guo et al. 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    Columns,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
    unique_with_counts,
)
from tillbook.llm.characters import LETTER, character_classes, decode_code_points
from tillbook.llm.frames import (
    pack_row_struct,
    map_batches,
    valid_utf8_text,
    unpack_row_struct,
)
from tillbook.llm.training_sample import (
    count_labels,
    collect_training_sample,
    downsample_by_label,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_LANGUAGES = 1000

# Knuth's multiplicative hashing constant.
_HASH_MULTIPLIER = np.uint32(2654435761)

_EPOCHS = 2
_TEXTS_PER_CALIBRATION_TEXT = 5
# Character lengths of the snippets sampled from each training text, so the model handles short texts.
_SNIPPET_LENGTHS = (12, 60)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per entry of ``features`` and a column per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_id(
    docs: DataFrame,
    *,
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring rows where either is null.

    Document frequencies are computed over all remaining rows. The weights and temperature are fitted
    on a hash-based sample of at most ``max_rows`` distinct texts and ``max_bytes``, split equally
    across languages. If there are no rows, the model always predicts ``und``.
    """
    labelled_df = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        valid_utf8_text().alias("text"), F.col("lang").cast("string").alias("label")
    )
    label_counts = count_labels(labelled_df, _MAX_LANGUAGES)
    idf = _inverse_document_frequencies(labelled_df, sum(label_counts.values()))
    sample = collect_training_sample(
        downsample_by_label(labelled_df, label_counts, F.col("text"), max_rows),
        label_counts,
        max_bytes,
    )
    languages, first_indices, labels = np.unique(
        sample.labels, return_index=True, return_inverse=True
    )

    rng = np.random.default_rng(0)
    is_calibration = (
        np.arange(len(labels)) - first_indices[labels] + 1
    ) % _TEXTS_PER_CALIBRATION_TEXT == 0
    training_data = _augment_with_snippets(
        sample.texts.filter(~is_calibration), labels[~is_calibration], rng
    )
    features, weights = _fit_ftrl(*training_data, len(languages), idf, ftrl, rng)
    model = LanguageModel(tuple(languages), idf, features, weights)
    if not is_calibration.any():
        return model
    texts, labels = _augment_with_snippets(
        sample.texts.filter(is_calibration), labels[is_calibration], rng
    )
    logits, _ = _logits(texts, model, character_classes())
    return replace(model, temperature=fit_temperature(logits, labels))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language as ``lang_pred`` and its calibrated probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that
    sorts first. Rows are scored independently, regardless of id, and without a shuffle.
    """
    classes = character_classes()

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            logits, has_letter = _logits(texts, model, classes)
            probabilities = _softmax(logits[has_letter] / model.temperature)
            predictions[has_letter] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predictions_df = pack_row_struct(docs, prediction=predict(valid_utf8_text()))
    return unpack_row_struct(
        predictions_df.select("row", "prediction.*"), "lang_pred", "score"
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood softmax temperature between 1/20 and 20.

    Uses bisection to find where the expected logit equals the true label's logit, summed over rows.
    """
    true_logit_sum = logits[np.arange(len(labels)), labels].sum()
    low = 1 / 20
    high = 20.0
    for _ in range(30):
        mid = (low * high) ** 0.5
        is_overconfident = (_softmax(logits / mid) * logits).sum() > true_logit_sum
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _ngram_counts(texts: pa.Array, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse character n-gram counts as (text index, feature, count) arrays.

    An n-gram covers the letters of a single word and may include its boundaries.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points = decode_code_points(flatten(padded)[0])
    is_letter = classes[code_points] == LETTER
    code_points = code_points * is_letter + np.uint32(1)
    text_keys = (
        offsets_to_parent_indices(
            lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        ).astype(np.uint32)
        << _FEATURE_BITS
    )

    hashes = np.zeros(len(code_points), np.uint32)
    is_valid = is_letter
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[offset:]) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[: len(hashes)] | hashes >> (32 - _FEATURE_BITS))[is_valid]
        )
        hashes = (hashes ^ hashes >> 15)[:-1]
        is_valid = (
            (is_valid & is_letter[offset:])[:-1]
            if offset
            else is_letter[:-1] | is_letter[1:]
        )
    keys, counts = unique_with_counts(np.concatenate(keys))
    return (
        (keys >> _FEATURE_BITS).astype(np.intp),
        (keys % _NUM_FEATURES).astype(np.intp),
        counts,
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF with sublinear TF, as sparse (text index, feature, value) arrays."""
    text_indices, features, counts = _ngram_counts(texts, classes)
    values = (1 + np.log(counts)) * idf[features]
    return (
        text_indices,
        features,
        values / np.sqrt(np.bincount(text_indices, values**2))[text_indices],
    )


def _inverse_document_frequencies(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    classes = character_classes()

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in slice_by_bytes(texts):
                doc_freqs += np.bincount(
                    _ngram_counts(texts[chunk], classes)[1], minlength=_NUM_FEATURES
                )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_batches(
        labelled_df.select("text"), count_doc_freqs, "feature long, holders long"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), _NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _augment_with_snippets(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    snippets = []
    for length in _SNIPPET_LENGTHS:
        for text in texts.to_pylist():
            start = rng.integers(max(len(text) - length, 0) + 1)
            snippets.append(text[start : start + length])
    augmented_texts = pa.concat_arrays([texts, pa.array(snippets, texts.type)])
    return augmented_texts, np.tile(labels, 1 + len(_SNIPPET_LENGTHS))


def _fit_ftrl(
    texts: pa.Array,
    labels: np.ndarray,
    num_languages: int,
    idf: np.ndarray,
    ftrl: FtrlParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the features with nonzero weights, and those weights."""
    examples, is_seen = [], np.zeros(_NUM_FEATURES, bool)
    for chunk in slice_by_bytes(texts):
        text_indices, features, values = _tf_idf(texts[chunk], idf, character_classes())
        is_seen[features] = True
        features, values = features.astype(np.int32), values.astype(np.float32)
        offsets = np.searchsorted(text_indices, np.arange(chunk.stop - chunk.start + 1))
        examples += [
            (features[start:stop], values[start:stop])
            for start, stop in pairwise(offsets)
        ]
    feature_to_row = np.cumsum(is_seen) - 1
    # Accumulators as in McMahan et al.: z sums the adjusted gradients and n the squared gradients.
    z, sqrt_n = np.zeros((2, is_seen.sum(), num_languages), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-ftrl.l1, ftrl.l1) - z
        return soft_thresholded / ((ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2)

    for i in np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)]):
        rows, values = feature_to_row[examples[i][0]], examples[i][1]
        prev_z, prev_sqrt_n = z[rows], sqrt_n[rows]
        weights = compute_weights(prev_z, prev_sqrt_n)
        error = _softmax(values @ weights)
        error[labels[i]] -= 1
        gradient = np.outer(values, error)
        sqrt_n[rows] = new_sqrt_n = np.sqrt(prev_sqrt_n**2 + gradient**2)
        z[rows] = prev_z + gradient - (new_sqrt_n - prev_sqrt_n) / ftrl.alpha * weights
    weights = compute_weights(z, sqrt_n)
    is_nonzero = weights.any(axis=1)
    return np.flatnonzero(is_seen)[is_nonzero], weights[is_nonzero]


def _logits(
    texts: pa.Array, model: LanguageModel, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-language logits and a mask of the texts that contain a letter."""
    logits = np.zeros((len(texts), len(model.languages)))
    has_letter = np.zeros(len(texts), bool)
    feature_to_row = np.full(_NUM_FEATURES, -1)
    feature_to_row[model.features] = np.arange(len(model.features))
    for chunk in slice_by_bytes(texts):
        text_indices, features, values = _tf_idf(texts[chunk], model.idf, classes)
        has_letter[chunk.start + text_indices] = True
        has_weight = feature_to_row[features] >= 0
        text_indices = text_indices[has_weight]
        rows = feature_to_row[features[has_weight]]
        values = values[has_weight]
        for language_index, weights in enumerate(model.weights.T):
            logits[chunk, language_index] = np.bincount(
                text_indices, values * weights[rows], len(texts[chunk])
            )
    return logits, has_letter


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
