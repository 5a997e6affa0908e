-- Each month's payout against that of every earlier month.
WITH months AS (
  SELECT month,
         cast(sum(payout) AS DECIMAL(28, 2)) AS total_payout,
         collect_list(cast(sum(payout) AS DECIMAL(28, 2)))
           OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM seller_months
  GROUP BY month
)
SELECT month, total_payout, prev_payout,
       percent(total_payout - prev_payout, prev_payout) AS mom_growth_pct
FROM months LATERAL VIEW OUTER posexplode(earlier) AS nth, prev_payout
ORDER BY month, nth
