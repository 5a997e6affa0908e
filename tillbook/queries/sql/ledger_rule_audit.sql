WITH checked AS (
  SELECT l.*,
         CASE tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12
                   ELSE 0.15 END AS due_rate,
         commission_amount - round_even(gmv::DECIMAL(28, 2) * commission_rate, 2)::DECIMAL(28, 2)
           AS commission_gap,
         net_payout::DECIMAL(28, 2) - gmv + commission_amount + coalesce(shipping_fee, 0)
           + coalesce(refund_amount, 0) - coalesce(discrepancy_amount, 0) AS payout_gap
  FROM payout_ledger l LEFT JOIN sellers USING (seller_id)
)
SELECT transaction_id, 'commission' AS rule_name, seller_id, commission_gap AS difference
FROM checked WHERE commission_gap != 0
UNION ALL
SELECT transaction_id, 'net_payout', seller_id, payout_gap FROM checked WHERE payout_gap != 0
UNION ALL
SELECT transaction_id, 'rate', seller_id, NULL FROM checked WHERE commission_rate != due_rate
UNION ALL
SELECT transaction_id, 'month', seller_id, NULL
FROM checked WHERE month != strftime(transaction_date, '%Y-%m')
UNION ALL
SELECT transaction_id, 'status', seller_id, NULL
FROM checked
WHERE CASE WHEN net_payout < 0 THEN status != 'On Hold'
           WHEN discrepancy_amount != 0 THEN status != 'Discrepancy'
           ELSE status NOT IN ('Processed', 'Pending', 'Discrepancy') END
