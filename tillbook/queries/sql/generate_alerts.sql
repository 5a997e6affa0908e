WITH reconciled AS ${seller_reconciliation},
counted (rule, cases, severity, type, wording, action) AS (
  SELECT 1, count(*), 'HIGH', 'Large Discrepancy', 'transactions with discrepancy > ₹400',
         'Immediate review required'
  FROM ${flagged_sales} WHERE abs_discrepancy > 400
  UNION ALL
  SELECT 2, count(*), 'CRITICAL', 'Seller Risk', 'sellers flagged as Critical risk',
         'Escalate to Channel Lead'
  FROM reconciled WHERE risk_tier = 'Critical'
  UNION ALL
  SELECT 3, count(*), 'MEDIUM', 'High Refund Rate', 'sellers with refund rate > 8%',
         'Review return policies'
  FROM reconciled WHERE refund_rate_pct > 8
)
SELECT severity, type, cases || ' ' || wording AS message, action FROM counted WHERE cases > 0
ORDER BY rule
