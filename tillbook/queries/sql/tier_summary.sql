SELECT tier,
       count(DISTINCT seller_id) AS active_sellers,
       count(*) AS transactions,
       sum(gmv) AS total_gmv,
       sum(commission_amount) AS total_commission,
       round((100 * avg(commission_rate))::DECIMAL(38, 9), 2) AS avg_commission_pct
FROM ${known_sales}
GROUP BY tier
