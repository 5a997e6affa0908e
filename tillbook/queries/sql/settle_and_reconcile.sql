SELECT category,
       count(DISTINCT seller_id) AS sellers,
       count(*) AS transactions,
       sum(gmv) AS total_gmv,
       sum(net_payout) AS total_payout,
       count(*) FILTER (status = 'Discrepancy') AS discrepancy_count
FROM ${settle_ledger} JOIN sellers USING (seller_id)
GROUP BY ALL
