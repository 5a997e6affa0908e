WITH dated AS (
  SELECT s.transaction_id, s.seller_id, s.gmv, s.commission_amount AS by_register,
         CASE u.change_type WHEN 'upsert' THEN u.tier WHEN 'delete' THEN NULL ELSE r.tier END
           AS tier_at_sale
  FROM ${settle_ledger} s
  LEFT JOIN sellers r ON r.seller_id = s.seller_id
  LEFT JOIN seller_updates u
    ON u.seller_id = s.seller_id
   AND u.changed_at <= s.transaction_date::TIMESTAMP
   AND u.change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY s.transaction_id
                             ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT transaction_id, seller_id, tier_at_sale,
       CASE tier_at_sale WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12
                         ELSE 0.15 END::DECIMAL(5, 4) AS commission_rate,
       round_even(gmv::DECIMAL(28, 2) * commission_rate, 2)::DECIMAL(18, 2) AS commission_amount,
       commission_amount - by_register AS adjustment
FROM dated
