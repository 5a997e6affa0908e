SELECT transaction_id, revision, seller_id, month, gmv, commission_amount, net_payout, status
FROM ${settled_revisions}
WHERE is_latest
