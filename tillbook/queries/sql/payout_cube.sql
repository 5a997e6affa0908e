SELECT grouping(month, tier, category, region)::INT AS rolled_up,
       month, tier, category, region,
       count(*) AS transactions,
       count(DISTINCT seller_id) AS active_sellers,
       sum(gmv) AS total_gmv,
       sum(commission_amount) AS total_commission,
       sum(net_payout) AS total_net_payout,
       count(*) FILTER (status = 'Discrepancy') AS discrepancy_count
FROM ${known_sales}
GROUP BY CUBE (month, tier, category, region)
HAVING count(*) > 0
