"""Streaming totals per day and payment method, where corrections retract the previous revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.actions import run_concurrently
from tillbook.functions.money import total
from tillbook.operators import settlement
from tillbook.policy import DEFAULT_POLICY, DISCREPANCY, Policy
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.publishing import DraftRelease, OutputFolder
from tillbook.sources.scratch import materialized
from tillbook.streaming.runtime import publish_batches

TOTALS_TABLE = "daily_totals"

# Each sale's current contribution to the totals; `share` is null if its latest revision was rejected.
CONTRIBUTIONS = KeyedTable(
    "contributions", keys=("transaction_id",), version=("revision",)
)

_CONTRIBUTION_EXPR = f"""if(reason IS NULL, struct(
    transaction_date,
    payment_method,
    1L AS transactions,
    gmv AS total_gmv,
    net_payout AS total_net_payout,
    bigint(status = '{DISCREPANCY}') AS discrepancy_count), NULL) AS share"""


def start_daily_totals(
    feed: DataFrame,
    sellers: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Incrementally update ``daily_totals`` in ``output_dir`` from a feed stream.

    Each micro-batch applies only the deltas from its own sales; historical sales are never
    re-aggregated.
    """

    def process_batch(draft: DraftRelease, batch: DataFrame, _: int) -> None:
        evaluated = settlement.evaluate_sales(batch, sellers, policy)
        incoming = evaluated.selectExpr(
            "transaction_id", "revision", _CONTRIBUTION_EXPR
        )
        with materialized(
            _get_changed_contributions(draft, incoming, batch), "changed-sales"
        ) as changes:
            run_concurrently(
                draft.spark,
                lambda: CONTRIBUTIONS.merge(
                    draft, changes.select("transaction_id", "new.*")
                ),
                lambda: draft.replace(TOTALS_TABLE, _apply_deltas(draft, changes)),
            )

    return publish_batches(feed, output_dir, process_batch, every=every)


def _get_changed_contributions(
    draft: DraftRelease, incoming: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` contribution of each sale that is new or has a higher revision."""
    versions = incoming.withColumn("is_new", F.lit(True))
    if CONTRIBUTIONS.name in draft:
        existing = CONTRIBUTIONS.read_keys(draft, batch)
        versions = versions.unionByName(existing.withColumn("is_new", F.lit(False)))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.expr("max(if(is_new, NULL, struct(revision, share))) AS old"),
            F.expr("max(if(is_new, struct(revision, share), NULL)) AS new"),
        )
        .filter("old IS NULL OR new.revision > old.revision")
    )


def _apply_deltas(draft: DraftRelease, changes: DataFrame) -> DataFrame:
    deltas = changes.selectExpr(
        "stack(2, 1, new.share, -1, old.share) AS (sign, share)"
    )
    entries = deltas.filter("share IS NOT NULL").select("share.*", "sign")
    if TOTALS_TABLE in draft:
        entries = entries.unionByName(
            draft.read(TOTALS_TABLE).withColumn("sign", F.lit(1))
        )
    return (
        entries.groupBy("transaction_date", "payment_method")
        .agg(
            F.expr("sum(sign * transactions) AS transactions"),
            total(F.expr("sign * total_gmv")).alias("total_gmv"),
            total(F.expr("sign * total_net_payout")).alias("total_net_payout"),
            F.expr("sum(sign * discrepancy_count) AS discrepancy_count"),
        )
        .filter("transactions > 0")
    )


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the daily totals as of the latest micro-batch."""
    return OutputFolder(spark, output_dir).current().read(TOTALS_TABLE)
