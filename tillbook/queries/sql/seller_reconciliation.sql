SELECT seller_id, seller_name, tier, category, region,
       count(*) AS total_txns,
       sum(gmv) AS total_gmv,
       sum(net_payout) AS total_payout,
       round((100 * avg(commission_rate))::DECIMAL(38, 9), 2) AS avg_commission_pct,
       round((100 * sum(refund_amount) / nullif(total_gmv, 0))::DECIMAL(38, 9), 2)
         AS refund_rate_pct,
       count(*) FILTER (points = 3) AS discrepancies,
       coalesce(sum(abs(discrepancy_amount)) FILTER (points = 3), 0) AS discrepancy_value,
       count(*) FILTER (points = 2) AS on_hold_txns,
       count(*) FILTER (points = 1) AS pending_txns,
       sum(points)::BIGINT + if(refund_rate_pct > 8, 5, 0) AS risk_score,
       CASE WHEN risk_score <= 3 THEN 'Low' WHEN risk_score <= 8 THEN 'Medium'
            WHEN risk_score <= 15 THEN 'High' WHEN risk_score <= 999 THEN 'Critical'
       END AS risk_tier
FROM ${known_sales}
GROUP BY seller_id, seller_name, tier, category, region
ORDER BY total_gmv DESC, seller_id
