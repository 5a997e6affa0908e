SELECT transaction_id,
       gmv::DECIMAL(28, 2) - commission_amount - coalesce(shipping_fee, 0)
         - coalesce(refund_amount, 0) AS expected_payout,
       paid AS paid_amount,
       paid - expected_payout AS discrepancy_amount,
       paid != expected_payout AS is_flagged
FROM payout_ledger
JOIN (SELECT transaction_id, sum(paid_amount) AS paid FROM ${paid_payments} GROUP BY ALL)
  USING (transaction_id)
