SELECT l.transaction_id, l.seller_id, net_payout,
       coalesce(sum(paid_amount), 0) AS paid_in_time,
       min(paid_at) AS first_paid_at,
       CASE WHEN count(payment_id) = 0 THEN 'missing'
            WHEN paid_in_time = net_payout THEN 'confirmed' ELSE 'mismatch' END AS confirmation
FROM payout_ledger l
LEFT JOIN ${paid_payments} p
  ON p.transaction_id = l.transaction_id
 AND paid_at >= transaction_date AND paid_at < transaction_date + 14
WHERE status IN ('Processed', 'Discrepancy') AND net_payout > 0
GROUP BY l.transaction_id, l.seller_id, net_payout
