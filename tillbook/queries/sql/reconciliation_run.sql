SELECT 'Monthly Summary' AS section, count(*) AS row_count,
       coalesce(sum(total_net_payout), 0) AS control_total
FROM ${monthly_payout_summary}
UNION ALL
SELECT 'Discrepancies', count(*), coalesce(sum(abs_discrepancy), 0) FROM ${detect_discrepancies}
UNION ALL
SELECT 'Seller Reconciliation', count(*), coalesce(sum(total_payout), 0)
FROM ${seller_reconciliation}
UNION ALL
SELECT 'Category Performance', count(*), coalesce(sum(total_gmv), 0) FROM ${category_performance}
