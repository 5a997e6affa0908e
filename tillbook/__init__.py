"""Marketplace payout settlement and reconciliation on Apache Spark."""

from tillbook.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
