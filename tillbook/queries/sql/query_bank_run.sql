SELECT 1 AS statement_no, count(*) AS row_count, coalesce(sum(total_commission), 0) AS control_total
FROM ${monthly_payout_summary}
UNION ALL SELECT 2, count(*), coalesce(sum(total_gmv), 0) FROM ${top_sellers_by_gmv}
UNION ALL SELECT 3, count(*), coalesce(sum(abs_impact), 0) FROM ${discrepancy_review_queue}
UNION ALL SELECT 4, count(*), coalesce(sum(total_gmv), 0) FROM ${category_refund_rates}
UNION ALL SELECT 5, count(*), coalesce(sum(risk_score), 0)::BIGINT FROM ${seller_risk_watchlist}
UNION ALL SELECT 6, count(*), coalesce(sum(prev_payout), 0) FROM ${payout_growth_all_pairs}
