-- Every sale of a registered seller that is in discrepancy status, largest impact first.
-- A profile is repeated for each salt that its seller's sales have, so a hot seller is split.
WITH profiles AS (
  SELECT seller_id, salt, seller_name, tier
  FROM (SELECT DISTINCT seller_id, salt FROM flagged_sales) JOIN sellers USING (seller_id)
)
SELECT transaction_id, seller_id, seller_name, tier, month, gmv, net_payout, discrepancy_amount,
       if(discrepancy_amount > 0, 'Overpayment', 'Underpayment') AS discrepancy_type,
       abs(discrepancy_amount) AS abs_impact
FROM flagged_sales JOIN profiles USING (seller_id, salt)
ORDER BY abs_impact DESC NULLS LAST, transaction_id
