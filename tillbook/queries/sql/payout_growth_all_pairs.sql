WITH months AS ${monthly_payout_summary}
SELECT later.month,
       later.total_net_payout AS total_payout,
       earlier.total_net_payout AS prev_payout,
       round((100 * (total_payout - prev_payout) / nullif(prev_payout, 0))::DECIMAL(38, 9), 2)
         AS mom_growth_pct
FROM months later LEFT JOIN months earlier ON earlier.month < later.month
ORDER BY later.month, earlier.month
