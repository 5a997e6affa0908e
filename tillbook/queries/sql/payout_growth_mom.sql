SELECT month,
       total_net_payout AS total_payout,
       lag(total_net_payout) OVER (ORDER BY month) AS prev_payout,
       round((100 * (total_payout - prev_payout) / nullif(prev_payout, 0))::DECIMAL(38, 9), 2)
         AS mom_growth_pct
FROM ${monthly_payout_summary}
ORDER BY month
