"""Bounded, deterministic stratified sampling of labelled texts, with an equal budget per label."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import checkpoint_and_free_shuffles


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts with their labels and weights (the labelled rows each text represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def count_labels(labelled: DataFrame, max_labels: int) -> dict:
    """Return the row count for each ``label``."""
    label_counts = dict(labelled.groupBy("label").count().take(max_labels + 1))
    if len(label_counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    return label_counts


def downsample_by_label(
    labelled: DataFrame, label_counts: dict, key: Column, most_rows: int
) -> DataFrame:
    """Sample at most ``most_rows`` distinct rows, taking the lowest ``key`` hashes per label."""
    quota = max(most_rows // max(len(label_counts), 1), 1)
    # Prefilter to about twice the quota with a hash threshold, so few rows need to be ranked.
    fractions = F.map_from_arrays(
        F.lit([*label_counts]), F.lit([2 * quota / n for n in label_counts.values()])
    )
    candidates = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    )
    candidates = candidates.filter(
        F.col("draw") < fractions[F.col("label")] if label_counts else F.lit(False)
    )
    return _take_within_budget(candidates.distinct(), F.lit(1), quota)


def collect_training_sample(
    downsampled: DataFrame, label_counts: dict, most_bytes: int
) -> TrainingSample:
    """Collect distinct ``text`` and ``label`` pairs in ``draw`` order, up to ``most_bytes``.

    Any text that exceeds its label's byte budget on its own is skipped.
    """
    label_budget = most_bytes // max(len(label_counts), 1)
    size = F.octet_length("text") + 1
    deduplicated = downsampled.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    table = _take_within_budget(deduplicated, size, label_budget).toArrow()
    table = table.sort_by(
        [(column, "ascending") for column in ("label", "draw", "text")]
    )
    labels = table["label"].to_numpy()
    unique_labels, label_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([label_counts[label] for label in unique_labels]) / sample_counts
    )[label_indices]
    return TrainingSample(table["text"].combine_chunks(), labels, weights)


def _take_within_budget(df: DataFrame, cost: Column, budget: int) -> DataFrame:
    """For each label, keep rows in ``draw`` order while their cumulative cost fits ``budget``.

    Only draws and costs go through the window, so a label's texts are never shuffled to a single
    task. The selected keys are broadcast for a semi-join; the sample's row limit bounds their count.
    """
    df = checkpoint_and_free_shuffles(df, "training-rows")
    join_keys = ["label", "draw"]
    costs = (
        df.groupBy(join_keys)
        .agg(F.sum(cost).alias("cost"))
        .filter(F.col("cost") <= budget)
    )
    cumulative_cost = F.sum("cost").over(Window.partitionBy("label").orderBy("draw"))
    selected_keys = (
        costs.withColumn("fits", cumulative_cost <= budget)
        .filter("fits")
        .select(join_keys)
    )
    return df.join(F.broadcast(selected_keys), join_keys, "left_semi")
