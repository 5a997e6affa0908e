"""Change data capture (CDC) and tier history for the seller register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.latest import get_latest_by_key
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.sources import schemas
from tillbook.sources.scratch import materialize

UPSERT = "upsert"
DELETE = "delete"

# The latest change takes precedence; ties are broken by the highest update id.
CHANGE_ORDER = ("changed_at", "update_id")


def snapshot_to_changes(sellers: DataFrame) -> DataFrame:
    """Convert a register snapshot to upserts whose null timestamps sort before all real changes."""
    return sellers.selectExpr(
        "cast(NULL AS bigint) AS update_id",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        f"'{UPSERT}' AS change_type",
        *schemas.SELLERS.names,
    )


def filter_supported_changes(updates: DataFrame) -> DataFrame:
    """Keep upserts and deletes, ignoring other change types."""
    return updates.filter(F.col("change_type").isin(UPSERT, DELETE))


def build_change_log(sellers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial register snapshot and all later changes into a single change log."""
    return snapshot_to_changes(sellers).unionByName(filter_supported_changes(updates))


def build_tier_history(sellers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per seller and continuous period in one tier.

    ``valid_from`` is inclusive and null for a period from the initial snapshot; ``valid_to`` is
    exclusive and null for a period that is still open.
    """
    # The struct distinguishes an unregistered seller (null struct) from one with a null tier.
    tier_state = F.when(F.col("change_type") == UPSERT, F.struct("tier")).alias(
        "standing"
    )
    change_log = build_change_log(sellers, updates).select(
        "seller_id", *CHANGE_ORDER, tier_state
    )
    deduplicated = materialize(
        get_latest_by_key(change_log, ["seller_id", "changed_at"], ["update_id"]),
        "instants",
    )
    transitions = with_running_aggregates(
        deduplicated, ["seller_id"], ["changed_at"], previous={"was": F.col("standing")}
    )
    transitions = transitions.filter("NOT standing <=> was").selectExpr(
        "seller_id", "changed_at", "standing", "false AS is_end"
    )

    # Each transition closes the previous period; a final sentinel row per seller emits the open one.
    sentinels = deduplicated.selectExpr("seller_id", "true AS is_end").distinct()
    period_ends = with_running_aggregates(
        materialize(
            transitions.unionByName(sentinels, allowMissingColumns=True), "turns"
        ),
        group_by=["seller_id"],
        order_by=["is_end", "changed_at"],
        sums={"opened": F.expr("int(standing IS NOT NULL)")},
        previous={"closed": F.struct("changed_at", "standing")},
    )
    return period_ends.filter("closed.standing IS NOT NULL").selectExpr(
        "seller_id",
        "int(opened) - int(standing IS NOT NULL) AS period_no",
        "closed.standing.tier",
        "closed.changed_at AS valid_from",
        "changed_at AS valid_to",
    )


def build_tier_calendars(sellers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each seller's ``register_tier`` and ``tier_changes`` as ``(day, tier)``, newest first.

    A change takes effect at the first midnight at or after it. Only the latest change per effective
    date is kept, so the array size is bounded by the number of days however often a seller changes.
    """
    effective_date = F.expr(
        "date_add(date(changed_at - INTERVAL 1 MICROSECOND), 1) AS day"
    )
    tier = F.when(F.col("change_type") == UPSERT, F.col("tier")).alias("tier")
    change_log = build_change_log(sellers, updates).select(
        "seller_id", effective_date, tier, *CHANGE_ORDER
    )
    return (
        get_latest_by_key(change_log, ["seller_id", "day"], CHANGE_ORDER)
        .groupBy("seller_id")
        .agg(
            F.expr("max(tier) FILTER (WHERE day IS NULL) AS register_tier"),
            F.sort_array(
                F.expr(
                    "collect_list(struct(day, tier)) FILTER (WHERE day IS NOT NULL)"
                ),
                asc=False,
            ).alias("tier_changes"),
        )
    )
