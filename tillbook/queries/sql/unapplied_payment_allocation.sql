WITH paid AS ${paid_payments},
credits AS (
  SELECT payment_id, seller_id, paid_amount,
         sum(paid_amount) OVER (PARTITION BY seller_id ORDER BY paid_at, payment_id) AS paid_through
  FROM paid WHERE transaction_id IS NULL AND paid_amount > 0
),
debts AS (
  SELECT transaction_id, seller_id, net_payout,
         sum(net_payout) OVER (PARTITION BY seller_id ORDER BY transaction_date, transaction_id)
           AS owed_through
  FROM payout_ledger ANTI JOIN paid USING (transaction_id)
  WHERE status IN ('Processed', 'Discrepancy') AND net_payout > 0
),
applied AS (
  SELECT payment_id, transaction_id, seller_id,
         least(paid_through, owed_through)
           - greatest(paid_through - paid_amount, owed_through - net_payout) AS allocated_amount
  FROM credits JOIN debts USING (seller_id)
  WHERE allocated_amount > 0
)
SELECT * FROM applied
UNION ALL
SELECT payment_id, NULL, credits.seller_id, paid_amount - coalesce(sum(allocated_amount), 0) AS rest
FROM credits LEFT JOIN applied USING (payment_id)
GROUP BY payment_id, credits.seller_id, paid_amount
HAVING rest > 0
