SELECT seller_id, risk_score FROM ${seller_reconciliation}
