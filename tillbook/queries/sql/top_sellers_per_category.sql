WITH seller_months AS (
  SELECT month, category, seller_id, seller_name,
         sum(gmv) AS total_gmv,
         count(*) FILTER (status = 'Discrepancy') AS disc_count,
         sum(sum(gmv)) OVER (PARTITION BY month, category) AS market
  FROM ${known_sales}
  GROUP BY month, category, seller_id, seller_name
)
SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY total_gmv DESC, seller_id))::INT
         AS gmv_rank,
       seller_id, seller_name, total_gmv, disc_count,
       round((100 * total_gmv / nullif(market, 0))::DECIMAL(38, 9), 2) AS share_pct
FROM seller_months
QUALIFY gmv_rank <= 10
