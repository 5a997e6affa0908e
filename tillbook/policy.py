"""Marketplace business rules: statuses, commission rates, risk weights and alert thresholds."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Self

# Payout statuses of a ledger row.
PROCESSED = "Processed"
PENDING = "Pending"
DISCREPANCY = "Discrepancy"
ON_HOLD = "On Hold"

# Statuses for which the payout has been released and a bank payment is expected.
RELEASED_STATUSES = (PROCESSED, DISCREPANCY)

# Payout discrepancy types.
OVERPAYMENT = "Overpayment"
UNDERPAYMENT = "Underpayment"

# Payment methods used for seller payouts.
PAYMENT_METHODS = ("NEFT", "IMPS", "UPI", "RTGS")

# Current commission rates by seller tier, and the fallback rate for all other sellers.
COMMISSION_RATES = {
    "Platinum": Decimal("0.08"),
    "Gold": Decimal("0.10"),
    "Silver": Decimal("0.12"),
}
STANDARD_RATE = Decimal("0.15")

# Risk tiers in ascending order of severity.
RISK_TIERS = ("Low", "Medium", "High", "Critical")
CRITICAL = RISK_TIERS[-1]


@dataclass(frozen=True)
class Policy:
    """Configurable business rules, with the current values as defaults.

    A threshold triggers only when a value is strictly greater than it.

    Attributes:
        commission_rates: Commission as a fraction of GMV, keyed by exact tier name.
        standard_rate: Fallback rate for other tiers and unregistered sellers.
        discrepancy_points: Risk points for each sale in discrepancy status.
        on_hold_points: Risk points for each sale on hold.
        pending_points: Risk points for each pending sale.
        high_refund_pct: Refund rate above which a seller triggers an alert and a risk penalty.
        high_refund_points: Risk points added for exceeding ``high_refund_pct``.
        risk_tier_tops: Inclusive upper score bounds of the Low, Medium and High tiers.
        risk_ceiling: Inclusive upper score bound of the Critical tier. A higher score gets no tier
            and triggers no alert; ``None`` leaves Critical unbounded.
        watchlist_points: Status points above which a seller is on the watchlist.
        large_discrepancy: Absolute discrepancy amount above which an alert is triggered.
    """

    commission_rates: Mapping[str, Decimal] = field(
        default_factory=COMMISSION_RATES.copy
    )
    standard_rate: Decimal = STANDARD_RATE
    discrepancy_points: int = 3
    on_hold_points: int = 2
    pending_points: int = 1
    high_refund_pct: Decimal = Decimal(8)
    high_refund_points: int = 5
    risk_tier_tops: tuple[int, int, int] = (3, 8, 15)
    risk_ceiling: int | None = 999
    watchlist_points: int = 10
    large_discrepancy: Decimal = Decimal(400)

    def __post_init__(self) -> None:
        for rate in (*self.commission_rates.values(), self.standard_rate):
            if (
                not isinstance(rate, Decimal | int)
                or not 0 <= rate <= 1
                or rate != round(rate, 4)
            ):
                raise ValueError(
                    f"a rate is a Decimal from 0 to 1 with up to 4 places: {rate!r}"
                )
        if min(self.discrepancy_points, self.on_hold_points, self.pending_points) < 0:
            raise ValueError("risk points cannot be negative")
        low, medium, high = self.risk_tier_tops
        if not low < medium < high or (
            self.risk_ceiling is not None and self.risk_ceiling <= high
        ):
            raise ValueError(
                "the tops of the risk tiers must rise from Low to Critical"
            )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Create a policy from a JSON object, using the defaults for omitted attributes."""
        return cls(**json.loads(text, parse_float=Decimal))


DEFAULT_POLICY = Policy()
