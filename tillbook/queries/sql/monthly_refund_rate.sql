SELECT * EXCLUDE total_net_payout FROM ${monthly_trend}
ORDER BY month
