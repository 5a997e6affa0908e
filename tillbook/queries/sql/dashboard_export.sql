SELECT 'kpi_overview' AS view_name, count(*) AS row_count FROM ${kpi_overview}
UNION ALL SELECT 'monthly_trend', count(*) FROM ${monthly_trend}
UNION ALL SELECT 'status_breakdown', count(*) FROM ${status_breakdown}
UNION ALL SELECT 'payment_method_breakdown', count(*) FROM ${payment_method_breakdown}
UNION ALL SELECT 'category_gmv', count(*) FROM ${category_gmv}
UNION ALL SELECT 'tier_summary', count(*) FROM ${tier_summary}
UNION ALL SELECT 'tier_distribution', count(*) FROM ${tier_distribution}
UNION ALL SELECT 'detect_discrepancies', count(*) FROM ${detect_discrepancies}
UNION ALL SELECT 'seller_reconciliation', count(*) FROM ${seller_reconciliation}
