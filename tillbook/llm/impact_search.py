"""Exact top-k inner product search over an impact-ordered index.

The index is divided into shards of a few thousand integer vectors. Within a shard, each component
is quantized to an impact, and vectors with the same impact in the same dimension form a posting
segment. A search accumulates scores one segment at a time, in descending order of impact, for a
block of queries at once.

The norm of each vector's unprocessed residual is known, so the Cauchy-Schwarz inequality gives an
upper bound on its final score. A query terminates early once that bound prunes all but a few
candidates from its top k. Those are rescored exactly, so quantization affects only the cost, never
the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import get_shuffle_partitions
from tillbook.llm.arrays import (
    Columns,
    serialize_arrays,
    run_offsets,
    deserialize_arrays,
)
from tillbook.llm.frames import checkpoint_and_free_shuffles, map_batches

SHARD_VECTORS = 4096

_COMPONENTS_PER_SHARD = 2**19
_IMPACT_LEVELS = 32
_SHARDS_PER_TASK = 8
_QUERIES_PER_TASK = 4096
_QUERIES_PER_BLOCK = 256

# A query terminates once at most this many candidates per result remain to be rescored.
_RESCORED_PER_RESULT = 16

# The inner product of two vectors with this squared norm still fits in a long.
_MAX_SQUARED_NORM = 2.0**62


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long.

    Returns null if the vector is null, contains a null or non-finite value, or has a norm large
    enough for its scores to overflow (above 2**31 after scaling).
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm <= _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def build_index(vectors_df: DataFrame) -> DataFrame:
    """Index each row's integer ``vector`` by its ``vec_id``, returning one row per shard.

    Rows with a null in either column are skipped, and duplicate rows are indexed separately. The
    result is a regular table that can be stored and searched repeatedly.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            width = np.diff(batch["vector"].offsets).max(initial=1)
            shard_size = min(max(_COMPONENTS_PER_SHARD // width, 1), SHARD_VECTORS)
            for start in range(0, len(batch), shard_size):
                shard = batch[start : start + shard_size]
                arrays = _postings(_as_matrix(shard["vector"]))
                arrays |= {"vec_id": shard["vec_id"], "vector": shard["vector"]}
                yield {"shard": [serialize_arrays(arrays)]}

    return map_batches(_filter_valid_vectors(vectors_df), build_shards, "shard binary")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Scores are inner products, with ties broken by the smaller ``vec_id``. Queries have the same
    columns as indexed rows and never match a row with their own id. Shorter vectors are zero-padded.
    If several query rows share an id, the lexicographically greatest vector is used. If there are
    fewer than ``k`` candidates, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = checkpoint_and_free_shuffles(
        index.select("shard", F.monotonically_increasing_id().alias("n")), "index"
    )
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries = checkpoint_and_free_shuffles(queries, "queries")

    # Each task searches one group of shards (a lane) for one batch of queries.
    num_shards = index.count()
    num_batches = math.ceil(max(queries.count(), 1) / _QUERIES_PER_TASK)
    num_lanes = max(
        1,
        math.ceil(num_shards / _SHARDS_PER_TASK),
        min(num_shards, get_shuffle_partitions(index)),
    )
    index = index.selectExpr(
        "shard",
        f"pmod(hash(n), {num_lanes}) AS lane",
        f"explode(sequence(0, {num_batches - 1})) AS batch",
    )
    queries = queries.selectExpr(
        "*",
        f"explode(sequence(0, {num_lanes - 1})) AS lane",
        f"pmod(hash(vec_id), {num_batches}) AS batch",
    )
    # Pin the partition count because these tasks do far more work than their input size suggests.
    index, queries = (
        df.repartition(get_shuffle_partitions(df), "lane", "batch").groupBy(
            "lane", "batch"
        )
        for df in (index, queries)
    )
    ddl = "query_id long, vec_id long, score long"
    candidates_df = index.cogroup(queries).applyInArrow(
        lambda left, right: _search_shards(left, right, k), ddl
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "CAST(vec_id AS long)", "CAST(vector AS array<long>)"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded matrix rows, padded or truncated to ``width`` if given."""
    lengths = np.diff(vectors.offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _postings(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Build a shard's segments (dimension, signed impact, rows) by descending absolute impact."""
    step = math.ceil(np.abs(vectors).max(initial=1) / _IMPACT_LEVELS)
    impacts = (vectors + step // 2) // step * step
    rows, dimensions = np.nonzero(impacts)
    impacts = impacts[rows, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    offsets = run_offsets(dimensions[order], impacts[order])
    segment_starts = order[offsets[:-1]]
    return {
        "dimension": dimensions[segment_starts],
        "impact": impacts[segment_starts],
        "offsets": offsets,
        "rows": rows[order].astype(np.uint16),
    }


def _search_shards(shards: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top k in ``shards``, carrying pruning thresholds between shards."""
    query_ids = queries["vec_id"].to_numpy()
    vectors = queries["vector"].combine_chunks()
    blocks = [
        slice(i, i + _QUERIES_PER_BLOCK)
        for i in range(0, len(queries), _QUERIES_PER_BLOCK)
    ]
    accumulators = [_TopKAccumulator(query_ids[block], k) for block in blocks]
    for serialized in shards["shard"]:
        shard = IndexShard(deserialize_arrays(serialized))
        for block, acc in zip(blocks, accumulators):
            matrix = _as_matrix(vectors[block], shard.vectors.shape[1])
            for query_index, rows in shard.possible_members(
                matrix, acc.query_ids, acc.bars(), k
            ):
                acc.enter(
                    query_index,
                    shard.ids[rows],
                    shard.vectors[rows] @ matrix[query_index],
                )
    results = np.concatenate(
        [np.empty((0, 3), np.int64), *(top for acc in accumulators for top in acc.tops)]
    )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), results.T.copy())))


class _TopKAccumulator:
    """The running top-k (query id, vector id, exact score) rows for each query in a block."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self._k = query_ids, k
        self.tops = [np.empty((0, 3), np.int64)] * len(query_ids)

    def bars(self) -> np.ndarray:
        """Return the score threshold for entering each query's top k."""
        return np.array(
            [float(t[-1, 2]) if len(t) == self._k else -np.inf for t in self.tops]
        )

    def enter(self, query_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exactly scored candidates into a query's top k."""
        candidates = np.column_stack(
            [np.full(len(ids), self.query_ids[query_index]), ids, scores]
        )
        merged = np.concatenate([self.tops[query_index], candidates])
        self.tops[query_index] = merged[
            np.lexsort((merged[:, 1], -merged[:, 2]))[: self._k]
        ]


class IndexShard:
    """One shard of the index, loaded in memory."""

    def __init__(self, arrays: dict[str, pa.Array]):
        self.ids = arrays["vec_id"].to_numpy()
        self.vectors = _as_matrix(arrays["vector"])
        dimensions = arrays["dimension"].to_numpy()
        impacts = arrays["impact"].to_numpy()
        rows = np.split(
            arrays["rows"].to_numpy().astype(np.intp), arrays["offsets"].to_numpy()[1:]
        )

        # The termination check scans every score, so run it only each time the impact roughly halves.
        halvings = (
            np.log2(np.abs(impacts[:1]) / np.abs(impacts)).astype(int).clip(min=1)
        )
        stops = run_offsets(halvings)[1:] if len(impacts) else [0]
        self.stages, residuals = [], self.vectors.astype(float)
        # Scores are summed in single precision; adding this margin to the norm covers rounding error.
        rounding_margin = (
            np.linalg.norm(residuals, axis=1) * (residuals.shape[1] + 3) * 2.0**-22
        )
        for start, stop in zip([0, *stops], stops):
            segments = list(
                zip(dimensions[start:stop], impacts[start:stop], rows[start:stop])
            )
            for dimension, impact, segment_rows in segments:
                residuals[segment_rows, dimension] -= impact
            self.stages.append(
                (segments, np.linalg.norm(residuals, axis=1) + rounding_margin)
            )

    def possible_members(
        self, queries: np.ndarray, query_ids: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and top-k candidate rows as soon as the query can terminate."""
        active = np.arange(len(queries))
        query_norms = np.linalg.norm(queries, axis=1)
        scores = np.where(
            self.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        for stage, (segments, residual_norms) in enumerate(self.stages, 1):
            weights = np.ascontiguousarray(queries[active].T, np.float32)
            for dimension, impact, segment_rows in segments:
                scores[segment_rows] += weights[dimension] * np.float32(impact)

            scores_by_query = np.ascontiguousarray(scores.T)
            lower_bounds = self._kth_of_leaders(scores_by_query, queries[active], k)
            thresholds[active] = np.maximum(thresholds[active], lower_bounds)
            upper_bounds = scores_by_query + np.outer(
                query_norms[active], residual_norms
            )
            is_candidate = (upper_bounds >= thresholds[active, None]) & (
                scores_by_query > -np.inf
            )
            done = (is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * k) | (
                stage == len(self.stages)
            )
            for i in np.flatnonzero(done):
                yield active[i], np.flatnonzero(is_candidate[i])
            active = active[~done]
            scores = np.ascontiguousarray(scores[:, ~done])
            if not len(active):
                return

    def _kth_of_leaders(
        self, scores_by_query: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score.

        The bound is the minimum exact score among the k rows with the highest partial scores.
        """
        if len(self.ids) < k:
            return np.full(len(queries), -np.inf)
        top_rows = np.argpartition(scores_by_query, -k, axis=1)[:, -k:]
        exact_scores = np.einsum("qkd,qd->qk", self.vectors[top_rows], queries)
        is_eligible = np.take_along_axis(scores_by_query, top_rows, axis=1) > -np.inf
        return np.where(is_eligible, exact_scores, -np.inf).min(axis=1)
