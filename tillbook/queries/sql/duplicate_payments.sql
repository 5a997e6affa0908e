SELECT payment_id,
       lag(payment_id) OVER same AS previous_payment_id,
       transaction_id, seller_id, paid_amount, paid_at,
       lag(paid_at) OVER same AS previous_paid_at
FROM ${paid_payments}
WHERE transaction_id IS NOT NULL AND paid_amount > 0
WINDOW same AS (PARTITION BY transaction_id, paid_amount ORDER BY paid_at, payment_id)
QUALIFY paid_at <= previous_paid_at + INTERVAL 48 HOURS
