SELECT seller_id, seller_name, tier, category, total_txns AS txns, total_gmv,
       total_payout AS net_payout, discrepancies AS disc_count, refund_rate_pct
FROM ${seller_reconciliation}
ORDER BY total_gmv DESC, seller_id LIMIT 10
