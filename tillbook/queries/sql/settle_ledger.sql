SELECT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount,
       shipping_fee, refund_amount, discrepancy_amount, net_payout, status, payment_method
FROM ${settled_revisions}
WHERE is_latest
