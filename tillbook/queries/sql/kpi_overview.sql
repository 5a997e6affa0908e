SELECT count(*) AS transactions,
       count(DISTINCT seller_id) AS active_sellers,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       coalesce(sum(gmv), 0) AS total_gmv,
       coalesce(sum(net_payout), 0) AS total_net_payout,
       count(*) FILTER (status = 'Discrepancy') AS discrepancy_count,
       coalesce(sum(abs(discrepancy_amount)) FILTER (status = 'Discrepancy'), 0)
         AS discrepancy_value
FROM payout_ledger
