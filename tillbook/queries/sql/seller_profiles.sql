-- What the dashboard shows of each reconciled seller.
SELECT seller_id, seller_name, tier, category, region, total_txns, total_gmv, total_payout,
       risk_score
FROM ${seller_reconciliation}
