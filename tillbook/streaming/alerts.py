"""Streaming alerts for revisions that report a large payout discrepancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import abs_exceeds
from tillbook.functions.settlement import discrepancy_type
from tillbook.operators.alerts import LARGE_DISCREPANCY
from tillbook.operators.settlement import evaluate_sales
from tillbook.policy import DEFAULT_POLICY, DISCREPANCY, Policy
from tillbook.streaming.runtime import deduplicate_stream, start

ALERT_LOG = "alerts"

_LOG_SCHEMA = """
    transaction_id string, revision int, seller_id string, sent_at timestamp_ntz,
    discrepancy_amount decimal(18,2), net_payout decimal(18,2), discrepancy_type string,
    severity string"""


def start_discrepancy_alerts(
    feed: DataFrame,
    sellers: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
    past_sales: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append alerts to the Parquet log ``<output_dir>/alerts``, which can also be read as a stream.

    Each revision is evaluated independently: duplicates do not raise a second alert, and later
    revisions do not retract earlier alerts. Only flagged revisions with a large discrepancy are
    kept in the deduplication state.

    If ``sellers`` is too large to broadcast, the join is salted. When a static ``past_sales`` table
    is provided, only its skewed seller keys are salted; otherwise all keys are.
    """
    is_candidate = F.col("is_flagged") & abs_exceeds(
        "discrepancy_amount", policy.large_discrepancy
    )
    candidates = deduplicate_stream(
        feed.filter(is_candidate), "transaction_id", "revision"
    )
    alerts = (
        evaluate_sales(candidates, sellers, policy, keys_from=past_sales)
        .filter(F.isnull("reason") & (F.col("status") == DISCREPANCY))
        .select(
            "transaction_id",
            "revision",
            "seller_id",
            "sent_at",
            "discrepancy_amount",
            "net_payout",
            discrepancy_type("discrepancy_amount").alias("discrepancy_type"),
            F.lit(LARGE_DISCREPANCY.severity).alias("severity"),
        )
    )
    writer = alerts.writeStream.format("parquet").option(
        "path", f"{output_dir}/{ALERT_LOG}"
    )
    return start(feed.sparkSession, writer, output_dir, every, state_partitions)


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts raised so far."""
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{output_dir}/{ALERT_LOG}")
