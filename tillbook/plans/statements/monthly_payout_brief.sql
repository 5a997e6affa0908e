-- An analyst's statement: the five headline figures of each month.
SELECT month,
       count(DISTINCT seller_id) AS active_sellers,
       sum(gmv) AS total_gmv,
       sum(net_payout) AS total_net_payout,
       count_if(status = 'Discrepancy') AS discrepancy_count
FROM payout_ledger
GROUP BY month
ORDER BY month
