SELECT count(*) AS discrepancy_count, coalesce(sum(abs_discrepancy), 0) AS amount_at_risk
FROM ${detect_discrepancies}
