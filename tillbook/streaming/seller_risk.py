"""Seller risk scores, updated incrementally from a ledger stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import TOTAL_TYPE
from tillbook.functions.risk import sale_risk_points
from tillbook.operators.risk import with_risk
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.streaming.runtime import publish_batches

SCORES = KeyedTable("seller_scores", keys=("seller_id",), version=("batch_id",))
LEDGER_COLUMNS = ("seller_id", "transaction_date", "gmv", "refund_amount", "status")


def start_seller_risk(
    ledger: DataFrame,
    sellers: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Incrementally update ``seller_scores`` in ``output_dir`` from a ledger stream.

    ``watchlisted_on`` is the sale date on which a seller's cumulative points exceeded the watchlist
    threshold. Late-arriving sales can only move it earlier, so each seller's row only needs to store
    its totals and the days with points up to that date (at most eleven under the default policy).
    """

    def process_batch(draft: DraftRelease, entries: DataFrame, batch_id: int) -> None:
        if SCORES.name in draft:
            entries = entries.unionByName(
                _stored_rows_to_entries(SCORES.read_keys(draft, entries))
            )
        scores = _aggregate_seller_scores(entries, policy).join(
            sellers, "seller_id", "left_semi"
        )
        SCORES.merge(draft, scores.withColumn("batch_id", F.lit(batch_id)))

    sales = ledger.withColumn("points", sale_risk_points("status", policy)).selectExpr(
        "seller_id",
        "1 AS total_txns",
        "gmv AS total_gmv",
        "refund_amount AS total_refunds",
        "points",
        "if(points > 0, transaction_date, NULL) AS day",
        "points AS day_points",
    )
    return publish_batches(sales, output_dir, process_batch, every=every)


def _stored_rows_to_entries(stored_scores: DataFrame) -> DataFrame:
    """Convert stored scores to the entry schema: an undated totals row, plus exploded ``early_days``."""
    totals = stored_scores.select(
        "seller_id", "total_txns", "total_gmv", "total_refunds", "points"
    )
    early_days = stored_scores.select("seller_id", F.inline("early_days"))
    return totals.unionByName(early_days, allowMissingColumns=True)


def _aggregate_seller_scores(entries: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate entries into one score row per seller."""
    sum_exprs = [
        *(F.sum(name).alias(name) for name in ("total_txns", "points")),
        *(
            F.sum(name).cast(TOTAL_TYPE).alias(name)
            for name in ("total_gmv", "total_refunds")
        ),
    ]
    cumulative_points = F.col("so_far")
    day_points = F.col("day_points")
    is_early_day = (day_points > 0) & (
        cumulative_points - day_points <= policy.watchlist_points
    )
    aggregated = (
        entries.groupBy("seller_id", "day")
        .agg(*sum_exprs, F.sum(day_points).alias("day_points"))
        .withColumn(
            "so_far",
            F.sum(day_points).over(Window.partitionBy("seller_id").orderBy("day")),
        )
        .groupBy("seller_id")
        .agg(
            *sum_exprs,
            F.collect_list(F.when(is_early_day, F.struct("day", "day_points"))).alias(
                "early_days"
            ),
            F.min(
                F.when(cumulative_points > policy.watchlist_points, F.col("day"))
            ).alias("watchlisted_on"),
        )
    )
    return with_risk(aggregated, policy, points=F.col("points"))


def read_seller_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the seller risk scores as of the latest micro-batch."""
    return SCORES.read(OutputFolder(spark, output_dir).current()).select(
        "seller_id",
        "total_txns",
        "refund_rate_pct",
        "risk_score",
        "risk_tier",
        "watchlisted_on",
    )
