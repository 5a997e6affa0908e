SELECT seller_id, risk_score, risk_tier FROM ${seller_reconciliation}
