-- The ten largest registered sellers. Totalling first keeps single sales out of the join.
WITH totals AS (
  SELECT seller_id,
         sum(sales) AS txns,
         cast(sum(gmv) AS DECIMAL(28, 2)) AS total_gmv,
         cast(sum(payout) AS DECIMAL(28, 2)) AS net_payout,
         sum(refunds) AS refunds,
         sum(discrepancies) AS disc_count
  FROM seller_months
  GROUP BY seller_id
)
SELECT seller_id, seller_name, tier, category, txns, total_gmv, net_payout, disc_count,
       percent(refunds, total_gmv) AS refund_rate_pct
FROM totals JOIN sellers USING (seller_id)
ORDER BY total_gmv DESC, seller_id
LIMIT 10
