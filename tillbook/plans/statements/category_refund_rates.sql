-- Categories ranked by their number of discrepancies, rolled up from one row per seller.
WITH totals AS (
  SELECT seller_id,
         sum(sales) AS sales,
         sum(gmv) AS gmv,
         sum(refunds) AS refunds,
         sum(rates) AS rates,
         sum(discrepancies) AS discrepancies
  FROM seller_months
  GROUP BY seller_id
)
SELECT category,
       count(*) AS seller_count,
       cast(sum(gmv) AS DECIMAL(28, 2)) AS total_gmv,
       percent(sum(refunds), sum(gmv)) AS refund_rate_pct,
       sum(discrepancies) AS discrepancy_count,
       percent(sum(rates), sum(sales)) AS avg_commission_pct
FROM totals JOIN sellers USING (seller_id)
GROUP BY category
ORDER BY discrepancy_count DESC, category NULLS LAST
