"""Resample sources to target mixture weights, using only DataFrame functions.

A source whose target is 2.3 times its size gets two full epochs and one partial epoch. The partial
epoch consists of the documents whose hash is below a threshold. The threshold is found by radix
selection: word counts are summed by source and leading hash bits, and only the bucket in which the
target is reached is refined by the next bits, until one document remains. Applying the plan is then
a filter, and documents are never sorted.

Hashes do not depend on the budget, so the mixes are nested: a smaller mix is a subset of any larger
one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.llm.frames import (
    pack_row_struct,
    doc_id,
    checkpoint_and_free_shuffles,
    text,
    unpack_row_struct,
)

BITS_PER_LEVEL = 12
_SAMPLE_HASH_BITS = 60


def source_key() -> Column:
    """Return ``source`` as a non-null join key that sorts by code point, with null sources last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for each source and budget.

    ``sources`` has one row per ``source_key`` and ``budget``, with ``source_size`` and ``target``
    in words, the number of full ``epochs`` and the hash ``threshold`` for the partial epoch.
    """

    measured: DataFrame
    sources: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float | None = None) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` per planned row."""
        rows = self._with_copies(self.measured, budget)
        return rows.select("doc_id", "size", "source_size", "target", "copies")

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Build the mix by emitting each row of the planned ``docs`` its planned number of times."""
        rows = pack_row_struct(
            docs, source_key=source_key(), draw=_sample_hash(self.seed)
        )
        copies = F.explode(F.array_repeat(F.lit(True), "copies"))
        return unpack_row_struct(self._with_copies(rows, budget).select("row", copies))

    def _with_copies(self, rows: DataFrame, budget: float | None) -> DataFrame:
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the plan covers the budgets {self.budgets}, not {budget}"
            )
        sources = self.sources.filter(F.col("budget") == budget)
        rows = lookup_join(
            rows, sources, "source_key", spread_by="draw", keys_from=self.measured
        )
        return rows.withColumn(
            "copies", F.expr("CAST(epochs + if(draw < threshold, 1, 0) AS int)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate word budgets across the sources of ``docs`` in proportion to their weights.

    Args:
        docs: Must have a ``source`` column. Size is the word count, splitting on ASCII whitespace.
        weights: ``source`` and ``weight`` columns. Weights are summed per source, and sources
            without a positive total are excluded.
        budgets: Mix sizes to plan, as fractions of the total word count. The largest is the default.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.

    Each source's word count is within half a document of its target. A null source is treated like
    any other, and a null text has no words. Rows with the same id and text get the same number of
    copies and count as one document for that bound. The mix is deterministic given the rows and seed.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs <= 0:
        raise ValueError(
            "budgets must not be negative, and max_epochs must be positive"
        )
    word_count = F.regexp_count(text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = docs.select(
        doc_id(),
        source_key().alias("source_key"),
        word_count.alias("size"),
        _sample_hash(seed).alias("draw"),
    )
    doc_sizes = checkpoint_and_free_shuffles(doc_sizes, "sizes")

    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.select(
        source_key().alias("source_key"), F.col("weight").cast("double")
    )
    weights = (
        weights.groupBy("source_key")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    sources = source_sizes.join(weights, "source_key", "left").fillna({"weight": 0.0})
    sources = checkpoint_and_free_shuffles(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs)), "caps"
    )

    target_words = "CAST(round(target) AS long)"
    targets = _compute_source_targets(sources, budgets).selectExpr(
        "*",
        f"coalesce({target_words} div nullif(source_size, 0), 0) AS epochs",
        f"coalesce({target_words} % nullif(source_size, 0), 0) AS need",
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.select("source_key", "budget", "need")
    )
    plan = targets.join(thresholds, ["source_key", "budget"], "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(
        doc_sizes,
        checkpoint_and_free_shuffles(plan.drop("need"), "mix-plan"),
        budgets,
        seed,
    )


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), text()), 64 - _SAMPLE_HASH_BITS
    )


def _compute_source_targets(sources: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, level * weight)`` for a common level.

    Sources reach their caps in order of ``cap / weight``. Assuming the first k are capped gives a
    lower bound on the level that is exact for the right k, so the level is the maximum over all k.
    """
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted_sources = sources.filter("weight > 0").withColumn(
        "capped_at", F.expr("-cap / weight")
    )
    sums = {"weight_left": F.col("weight"), "cap_left": F.col("cap")}
    suffix_sums = with_running_aggregates(
        weighted_sources, [], ["capped_at", "source_key"], sums=sums
    )
    total_cap = weighted_sources.agg(F.sum("cap")).first()[0] or 0.0
    remaining_words = [
        budget * total_words - total_cap + F.col("cap_left") for budget in budgets
    ]
    levels = suffix_sums.select(
        [F.max(words / F.col("weight_left")) for words in remaining_words]
    ).first()
    level_by_budget = F.map_from_arrays(
        F.lit([*budgets]), F.lit([max(level or 0.0, 0.0) for level in levels])
    )
    return sources.select(
        "*", F.explode(level_by_budget).alias("budget", "level")
    ).selectExpr(
        "source_key", "budget", "source_size", "least(cap, level * weight) AS target"
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the ``draw`` threshold that selects about ``need`` words for each source and budget."""
    rows = doc_sizes.filter("size > 0").select("source_key", "draw", "size")
    resolved_dfs = []
    remainders = remainders.withColumn("parent", F.lit(0).cast("long"))
    bucket_window = Window.partitionBy("source_key", "parent").orderBy("bucket")
    for shift in range(_SAMPLE_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        rows = rows.withColumn("bucket", F.shiftright("draw", shift))
        histogram = rows.groupBy("source_key", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        histogram = histogram.withColumn(
            "parent", F.shiftright("bucket", BITS_PER_LEVEL)
        )
        histogram = histogram.withColumn(
            "before", F.sum("words").over(bucket_window) - F.col("words")
        )
        boundary_buckets = histogram.join(remainders, ["source_key", "parent"])
        boundary_buckets = boundary_buckets.withColumn("need", F.expr("need - before"))
        boundary_buckets = checkpoint_and_free_shuffles(
            boundary_buckets.filter("need BETWEEN 1 AND words"), "boundaries"
        )

        threshold_expr = "low + if(2 * need >= words, 1, 0) AS threshold"
        resolved_dfs.append(
            boundary_buckets.filter("low = high").selectExpr(
                "source_key", "budget", threshold_expr
            )
        )
        unresolved_buckets = boundary_buckets.filter("low < high")
        if unresolved_buckets.isEmpty():
            break
        remainders = unresolved_buckets.selectExpr(
            "source_key", "budget", "need", "bucket AS parent"
        )
        join_keys = ["source_key", "bucket"]
        rows = lookup_join(
            rows,
            unresolved_buckets.select(join_keys),
            join_keys,
            spread_by="draw",
            how="left_semi",
        )
        rows = checkpoint_and_free_shuffles(rows, "boundary-rows")
    return reduce(DataFrame.unionByName, resolved_dfs)
