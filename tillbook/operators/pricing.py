"""Recalculate commission using point-in-time seller tiers or proposed rate cards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.functions.money import MONEY_TYPE, TOTAL_TYPE, total
from tillbook.functions.settlement import (
    commission_amount,
    commission_rate,
    rejection_reason,
)
from tillbook.operators.register import build_tier_calendars
from tillbook.operators.settlement import get_latest_revisions
from tillbook.operators.totals import with_seller_profile
from tillbook.policy import DEFAULT_POLICY, Policy


def commission_at_sale_time(
    feed: DataFrame,
    sellers: DataFrame,
    updates: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each new sale's commission from its seller's tier as of the start of the sale date.

    ``adjustment`` is that commission minus the commission under the register snapshot's tier.
    """
    revisions = feed.select(
        "transaction_id", "revision", "seller_id", "transaction_date", "gmv"
    )
    sales = get_latest_revisions(revisions).filter(rejection_reason().isNull())
    tier_calendars = build_tier_calendars(sellers, updates)
    latest_change = F.expr(
        "get(filter(tier_changes, change -> change.day <= transaction_date), 0)"
    )
    register_commission = commission_amount(
        "gmv", commission_rate("register_tier", policy)
    )
    return (
        with_seller_profile(
            sales,
            tier_calendars,
            "register_tier",
            "tier_changes",
            how="left",
            keys_from=feed,
        )
        .withColumn("change", latest_change)
        .withColumn(
            "tier_at_sale", F.expr("if(change IS NULL, register_tier, change.tier)")
        )
        .withColumn("commission_rate", commission_rate("tier_at_sale", policy))
        .withColumn("commission_amount", commission_amount("gmv", "commission_rate"))
        .select(
            "transaction_id",
            "seller_id",
            "tier_at_sale",
            "commission_rate",
            "commission_amount",
            (F.col("commission_amount") - register_commission)
            .cast(MONEY_TYPE)
            .alias("adjustment"),
        )
    )


def reprice(
    ledger: DataFrame,
    sellers: DataFrame,
    rate_cards: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate the commission and the number of new payout holds for each rate card and tier.

    Commission is rounded per sale, so totals cannot simply be rescaled. In one scan, each sale is
    priced under every card that lists its tier and once at the current rate. The current-rate
    totals are the fallback for every card that omits the tier.
    """
    rates_by_tier = rate_cards.groupBy("tier").agg(
        F.expr("collect_set(struct(card_name, commission_rate AS rate)) AS offers")
    )
    sales = with_seller_profile(ledger, sellers, "tier", how="left")
    current_rate = F.struct(
        F.lit(None).cast("string").alias("card_name"),
        commission_rate("tier", policy).alias("rate"),
    )
    is_newly_held = "net_payout >= 0 AND net_payout + commission_amount < charged"
    repriced_totals = (
        lookup_join(
            sales, rates_by_tier, "tier", spread_by="transaction_id", how="left"
        )
        .select(
            "*",
            F.inline(
                F.coalesce(
                    F.array_append("offers", current_rate), F.array(current_rate)
                )
            ),
        )
        .withColumn("charged", commission_amount("gmv", "rate"))
        .groupBy("tier", "card_name")
        .agg(
            F.count("*").alias("transactions"),
            total("commission_amount").alias("booked_commission"),
            total("charged").alias("new_commission"),
            F.count_if(F.expr(is_newly_held)).alias("newly_held"),
        )
        .withColumn(
            "naming", F.collect_set("card_name").over(Window.partitionBy("tier"))
        )
        .withColumn("all_cards", rate_cards.agg(F.collect_set("card_name")).scalar())
    )
    return repriced_totals.selectExpr(
        "explode(if(card_name IS NULL, array_except(all_cards, naming), array(card_name)))"
        " AS card_name",
        "tier",
        "transactions",
        "booked_commission",
        "new_commission",
        f"cast(new_commission - booked_commission AS {TOTAL_TYPE}) AS commission_change",
        "newly_held",
    )
