"""The three standard alerts. Each produces one row with a case count, or no row if not triggered."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import abs_exceeds
from tillbook.operators.risk import with_risk
from tillbook.operators.totals import seller_totals
from tillbook.policy import CRITICAL, DEFAULT_POLICY, DISCREPANCY, Policy


@dataclass(frozen=True)
class AlertTemplate:
    """The text fields of an alert. The message is the case count followed by ``cases``."""

    severity: str
    type: str
    cases: str
    action: str


# Templates for the three alerts, in output order.
LARGE_DISCREPANCY = AlertTemplate(
    severity="HIGH",
    type="Large Discrepancy",
    cases="transactions with discrepancy > ₹{policy.large_discrepancy}",
    action="Immediate review required",
)
CRITICAL_SELLERS = AlertTemplate(
    severity="CRITICAL",
    type="Seller Risk",
    cases="sellers flagged as Critical risk",
    action="Escalate to Channel Lead",
)
HIGH_REFUND_RATE = AlertTemplate(
    severity="MEDIUM",
    type="High Refund Rate",
    cases="sellers with refund rate > {policy.high_refund_pct}%",
    action="Review return policies",
)
DEFAULT_ALERTS = (LARGE_DISCREPANCY, CRITICAL_SELLERS, HIGH_REFUND_RATE)


def generate_alerts(
    ledger: DataFrame,
    sellers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    alerts: Sequence[AlertTemplate] = DEFAULT_ALERTS,
) -> DataFrame:
    """Return the triggered alerts in the given order, using a single scan of the ledger."""
    is_large = (F.col("status") == DISCREPANCY) & _is_large_discrepancy(policy)
    totals = seller_totals(
        ledger, sellers.select("seller_id"), large=F.count_if(is_large)
    )
    return _build_alerts(with_risk(totals, policy), alerts, policy)


def generate_report_alerts(
    discrepancies: DataFrame, reconciled: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for a completed report, counting only discrepancies above its threshold."""
    large_count = discrepancies.agg(
        F.count_if(_is_large_discrepancy(policy)).alias("large")
    )
    return _build_alerts(
        reconciled.unionByName(large_count, allowMissingColumns=True),
        DEFAULT_ALERTS,
        policy,
    )


def _is_large_discrepancy(policy: Policy) -> Column:
    return abs_exceeds("discrepancy_amount", policy.large_discrepancy)


def _build_alerts(
    metrics: DataFrame, alerts: Sequence[AlertTemplate], policy: Policy
) -> DataFrame:
    case_counts = {
        LARGE_DISCREPANCY: F.sum("large"),
        CRITICAL_SELLERS: F.count_if(F.col("risk_tier") == CRITICAL),
        HIGH_REFUND_RATE: F.count_if(F.col("refund_rate_pct") > policy.high_refund_pct),
    }

    def render_alert(alert: AlertTemplate) -> Column:
        message = F.concat_ws(
            " ", case_counts[alert], F.lit(alert.cases.format(policy=policy))
        )
        row = F.struct(
            F.lit(alert.severity).alias("severity"),
            F.lit(alert.type).alias("type"),
            message.alias("message"),
            F.lit(alert.action).alias("action"),
        )
        return F.when(case_counts[alert] > 0, row)

    triggered = F.array_compact(F.array(*(render_alert(alert) for alert in alerts)))
    return metrics.agg(triggered.alias("raised")).select(F.inline("raised"))
