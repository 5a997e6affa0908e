"""Graph analysis of bank payments: sellers that share accounts, and payout retry chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.graphs import connected_components, find_tree_roots
from tillbook.distributed.joins import lookup_join
from tillbook.distributed.ordered import with_running_aggregates
from tillbook.functions.money import TOTAL_TYPE, coalesce_zero, total
from tillbook.functions.risk import risk_points
from tillbook.operators.bank import (
    PAID,
    deduplicate_payments,
    filter_successful_payments,
)
from tillbook.operators.totals import totals_by
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.scratch import materialize

_SELLER_ACCOUNT_KEYS = ("seller_id", "account_ref")


def find_linked_seller_groups(
    payments: DataFrame, ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group sellers that share payout accounts, directly or transitively, and total their risk.

    An owner with several seller ids can keep each under the risk limits; the group total exposes
    this. Each account's sellers are linked to its minimum seller id rather than pairwise, so the
    number of edges is bounded by the number of payments.
    """
    seller_accounts = materialize(
        payments.select(*_SELLER_ACCOUNT_KEYS).dropna().distinct(), "uses"
    )
    holders = seller_accounts.groupBy("account_ref").agg(
        F.min("seller_id").alias("holder")
    )
    edges = lookup_join(seller_accounts, holders, "account_ref", spread_by="seller_id")
    components = connected_components(edges.selectExpr("seller_id AS a", "holder AS b"))

    # Count each account only for its holder, so a group's distinct account count is a simple sum.
    account_counts = holders.groupBy(F.col("holder").alias("seller_id")).agg(
        F.count("*").alias("accounts")
    )
    seller_points = totals_by(ledger, "seller_id").select(
        "seller_id", risk_points(policy).alias("points")
    )
    members = materialize(
        components.selectExpr("node AS seller_id", "component AS group_id")
        .join(account_counts, "seller_id", "left")
        .join(seller_points, "seller_id", "left")
        .select(
            "seller_id",
            "group_id",
            "accounts",
            coalesce_zero("points").alias("risk_points"),
        ),
        "members",
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.sum("accounts").alias("group_accounts"),
        F.sum("risk_points").alias("group_risk_points"),
    )
    return lookup_join(members, group_totals, "group_id", spread_by="seller_id").select(
        "seller_id",
        "group_id",
        "group_size",
        "group_accounts",
        "risk_points",
        "group_risk_points",
    )


def account_changes(payments: DataFrame) -> DataFrame:
    """Return each seller's first use of each additional account, a sign of diverted payouts.

    ``previous_account`` is the account that the seller had most recently added before it.
    ``payments`` and ``paid_amount`` are the seller's totals for the new account, and
    ``other_sellers`` is the number of other sellers paid into it.
    """
    successful_payments = (
        filter_successful_payments(payments)
        .filter("paid_amount > 0")
        .dropna(subset=list(_SELLER_ACCOUNT_KEYS))
    )
    account_usage = materialize(
        deduplicate_payments(
            successful_payments, *_SELLER_ACCOUNT_KEYS, "paid_at", "paid_amount"
        )
        .groupBy(*_SELLER_ACCOUNT_KEYS)
        .agg(
            F.min("paid_at").alias("first_paid_at"),
            F.count("*").alias("payments"),
            F.sum("paid_amount").alias("paid_amount"),
        ),
        "account-uses",
    )
    other_seller_counts = account_usage.groupBy("account_ref").agg(
        (F.count("*") - 1).alias("other_sellers")
    )
    account_history = with_running_aggregates(
        account_usage,
        group_by=["seller_id"],
        order_by=["first_paid_at", "account_ref"],
        previous={"previous_account": F.col("account_ref")},
    )
    changes = materialize(
        account_history.filter("previous_account IS NOT NULL"), "account-changes"
    )
    return lookup_join(
        changes, other_seller_counts, "account_ref", spread_by="seller_id"
    ).select(
        *_SELLER_ACCOUNT_KEYS,
        "previous_account",
        "first_paid_at",
        "payments",
        "paid_amount",
        "other_sellers",
    )


def build_retry_chains(payments: DataFrame) -> DataFrame:
    """Aggregate the attempts of each retried payout to detect missing or duplicate payments.

    A retry is linked to its parent attempt only if the parent exists and is strictly earlier, which
    prevents cycles. Only retries and their parents are included in the iterative traversal.
    """
    attempt_columns = ("seller_id", "paid_at", "outcome", "paid_amount")
    retries = deduplicate_payments(
        payments.filter("retry_of IS NOT NULL"), "retry_of", *attempt_columns
    )
    retries = materialize(retries, "retries")
    parent_ids = retries.selectExpr("retry_of AS payment_id").distinct()
    parents = materialize(
        deduplicate_payments(
            payments.join(parent_ids, "payment_id", "left_semi"), *attempt_columns
        ),
        "parents",
    )

    parent_times = parents.selectExpr("payment_id AS retry_of", "paid_at AS parent_at")
    edges = lookup_join(retries, parent_times, "retry_of", spread_by="payment_id")
    edges = edges.filter("parent_at < paid_at").selectExpr(
        "payment_id AS node", "retry_of AS parent"
    )

    is_paid = F.col("outcome") == PAID
    retry_totals = (
        find_tree_roots(edges)
        .join(retries, F.expr("node = payment_id"))
        .groupBy("root")
        .agg(
            F.count("*").alias("retries"),
            F.max("depth").alias("depth"),
            F.max("paid_at").alias("last_at"),
            F.count_if(is_paid).alias("paid_retries"),
            total("paid_amount", where=is_paid).alias("paid_on_retry"),
        )
    )
    paid_on_first_attempt = F.when(is_paid, F.col("paid_amount")).otherwise(0)
    return retry_totals.join(parents, F.expr("root = payment_id")).select(
        F.col("root").alias("root_payment_id"),
        "seller_id",
        (F.col("retries") + 1).alias("attempts"),
        "depth",
        F.col("paid_at").alias("first_at"),
        "last_at",
        (F.col("paid_retries") + is_paid.cast("int")).alias("paid_attempts"),
        (F.col("paid_on_retry") + paid_on_first_attempt)
        .cast(TOTAL_TYPE)
        .alias("paid_amount"),
    )
