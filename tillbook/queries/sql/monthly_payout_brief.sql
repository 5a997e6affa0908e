SELECT month, active_sellers, total_gmv, total_net_payout, discrepancy_count
FROM ${monthly_payout_summary}
ORDER BY month
