SELECT month, total_gmv, total_net_payout, total_refunds,
       round((100 * total_refunds / nullif(total_gmv, 0))::DECIMAL(38, 9), 2) AS refund_rate_pct
FROM ${monthly_payout_summary}
ORDER BY month
