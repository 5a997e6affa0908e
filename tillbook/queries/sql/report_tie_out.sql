WITH sales AS (
  SELECT l.*, s.seller_id IS NOT NULL AS known, coalesce(abs(discrepancy_amount), 0) AS size
  FROM payout_ledger l LEFT JOIN sellers s ON s.seller_id = l.seller_id
)
SELECT month,
       sum(net_payout) AS ledger_payout,
       sum(if(known, net_payout, 0)) AS known_payout,
       sum(if(known, 0, net_payout)) AS unknown_payout,
       count(*) FILTER (NOT known) AS unknown_sales,
       sum(size) AS error_total,
       sum(if(status = 'Discrepancy' AND known, size, 0)) AS error_reported,
       sum(if(status = 'Discrepancy' AND NOT known, size, 0)) AS error_unknown_seller,
       sum(if(status = 'On Hold', size, 0)) AS error_on_hold,
       sum(if(status IN ('Discrepancy', 'On Hold'), 0, size)) AS error_other_status
FROM sales
GROUP BY month
