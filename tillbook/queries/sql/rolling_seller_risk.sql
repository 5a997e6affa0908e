WITH periods AS (
  SELECT DISTINCT seller_id, transaction_date,
         count(*) OVER quarter AS total_txns,
         sum(gmv) OVER quarter AS period_gmv,
         sum(coalesce(refund_amount, 0)) OVER quarter AS refunds,
         sum(points) OVER quarter AS period_points
  FROM ${known_sales}
  WINDOW quarter AS (PARTITION BY seller_id ORDER BY transaction_date
                     RANGE BETWEEN INTERVAL 91 DAYS PRECEDING AND CURRENT ROW)
)
SELECT seller_id, transaction_date, total_txns,
       round((100 * refunds / nullif(period_gmv, 0))::DECIMAL(38, 9), 2) AS refund_rate_pct,
       period_points::BIGINT + if(refund_rate_pct > 8, 5, 0) AS risk_score,
       CASE WHEN risk_score <= 3 THEN 'Low' WHEN risk_score <= 8 THEN 'Medium'
            WHEN risk_score <= 15 THEN 'High' WHEN risk_score <= 999 THEN 'Critical'
       END AS risk_tier
FROM periods
