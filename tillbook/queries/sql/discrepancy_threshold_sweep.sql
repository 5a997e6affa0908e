WITH steps AS (
  SELECT threshold::INT AS threshold,
         count(transaction_id) AS discrepancy_count,
         count(DISTINCT seller_id) AS sellers,
         sum(if(discrepancy_amount > 0, discrepancy_amount, 0)) AS overpaid,
         sum(if(discrepancy_amount < 0, abs_discrepancy, 0)) AS underpaid,
         coalesce(sum(abs_discrepancy), 0) AS amount_at_risk
  FROM range(0, 501, 50) t(threshold) LEFT JOIN ${flagged_sales} ON abs_discrepancy > threshold
  GROUP BY ALL
)
SELECT * EXCLUDE at_zero,
       round((100 * amount_at_risk / nullif(at_zero, 0))::DECIMAL(38, 9), 2) AS covered_pct
FROM (SELECT *, first(amount_at_risk) OVER (ORDER BY threshold) AS at_zero FROM steps)
ORDER BY threshold
