SELECT transaction_id,
       min(transaction_id) OVER alike AS original_id,
       seller_id, transaction_date, gmv, net_payout,
       count(*) OVER alike AS group_size
FROM payout_ledger
WHERE seller_id IS NOT NULL AND gmv > 0
WINDOW alike AS (PARTITION BY seller_id, transaction_date, gmv, shipping_fee, payment_method)
QUALIFY transaction_id != original_id
