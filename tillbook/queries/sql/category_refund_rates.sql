SELECT category, sellers AS seller_count, total_gmv, refund_rate_pct, discrepancy_count,
       avg_commission_pct
FROM ${category_performance}
ORDER BY discrepancy_count DESC, category
