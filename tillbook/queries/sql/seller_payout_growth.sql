SELECT *,
       lag(month) OVER by_month AS prev_month,
       lag(total_payout) OVER by_month AS prev_payout,
       round((100 * (total_payout - prev_payout) / nullif(prev_payout, 0))::DECIMAL(38, 9), 2)
         AS growth_pct
FROM (SELECT seller_id, month, sum(net_payout) AS total_payout FROM payout_ledger GROUP BY ALL)
WHERE seller_id IS NOT NULL
WINDOW by_month AS (PARTITION BY seller_id ORDER BY month)
