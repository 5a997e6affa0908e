FROM (SELECT *, status = 'Discrepancy' AS is_discrepancy FROM payout_ledger)
SELECT month,
       count(DISTINCT seller_id) AS active_sellers,
       count(*) AS total_transactions,
       sum(gmv) AS total_gmv,
       sum(commission_amount) AS total_commission,
       sum(refund_amount) AS total_refunds,
       sum(net_payout) AS total_net_payout,
       round((100 * total_net_payout / nullif(total_gmv, 0))::DECIMAL(38, 9), 2)
         AS payout_ratio_pct,
       count(*) FILTER (is_discrepancy) AS discrepancy_count,
       coalesce(sum(abs(discrepancy_amount)) FILTER (is_discrepancy), 0) AS discrepancy_value
GROUP BY month
ORDER BY month
