SELECT category,
       count(DISTINCT seller_id) AS sellers,
       count(*) AS transactions,
       sum(gmv) AS total_gmv,
       sum(net_payout) AS total_payout,
       round((100 * avg(commission_rate))::DECIMAL(38, 9), 2) AS avg_commission_pct,
       round((100 * sum(refund_amount) / nullif(total_gmv, 0))::DECIMAL(38, 9), 2)
         AS refund_rate_pct,
       count(*) FILTER (status = 'Discrepancy') AS discrepancy_count
FROM ${known_sales}
GROUP BY category
ORDER BY total_gmv DESC, category
