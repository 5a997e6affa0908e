"""Percentage of newly reported sales with an error flag, over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import percent, total
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.streaming.runtime import deduplicate_stream, publish_batches

RATES_TABLE = "flag_rates"
FEED_COLUMNS = (
    "transaction_id",
    "revision",
    "sent_at",
    "payment_method",
    "is_flagged",
    "discrepancy_amount",
)


def start_flag_rates(
    feed: DataFrame,
    output_dir: str,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Incrementally update ``flag_rates`` in ``output_dir`` per ``sent_at`` window and payment method.

    Each sale is counted once, using its first revision, so a spike reveals a faulty payment channel
    before any corrections arrive. Each micro-batch adds its new sales to the stored aggregates.
    """

    def process_batch(draft: DraftRelease, new_sales: DataFrame, _: int) -> None:
        entries = new_sales.withColumn(
            "period", F.window("sent_at", length, slide)
        ).selectExpr(
            "period.start AS window_start",
            "payment_method",
            "1 AS transactions",
            "if(is_flagged, 1, 0) AS flagged",
            "if(is_flagged, abs(discrepancy_amount), NULL) AS flagged_value",
        )
        if RATES_TABLE in draft:
            entries = entries.unionByName(draft.read(RATES_TABLE).drop("flagged_pct"))
        draft.replace(RATES_TABLE, _aggregate_flag_rates(entries))

    new_sales = deduplicate_stream(
        feed.filter("revision = 1").select(*FEED_COLUMNS), "transaction_id"
    )
    return publish_batches(
        new_sales,
        output_dir,
        process_batch,
        every=every,
        state_partitions=state_partitions,
    )


def _aggregate_flag_rates(entries: DataFrame) -> DataFrame:
    return entries.groupBy("window_start", "payment_method").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("flagged").alias("flagged"),
        percent(F.sum("flagged"), F.sum("transactions")).alias("flagged_pct"),
        total("flagged_value").alias("flagged_value"),
    )


def read_flag_rates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the flag rates as of the latest micro-batch, including incomplete windows."""
    return OutputFolder(spark, output_dir).current().read(RATES_TABLE)
