SELECT * EXCLUDE total_refunds FROM ${monthly_payout_summary}
ORDER BY month
