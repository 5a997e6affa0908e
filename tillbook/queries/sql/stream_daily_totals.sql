SELECT transaction_date, payment_method,
       count(*) AS transactions,
       sum(gmv) AS total_gmv,
       sum(net_payout) AS total_net_payout,
       count(*) FILTER (status = 'Discrepancy') AS discrepancy_count
FROM ${settle_ledger}
GROUP BY ALL
