SELECT category, total_gmv, refund_rate_pct, discrepancy_count FROM ${category_performance}
ORDER BY total_gmv DESC, category
