WITH listed AS (
  SELECT seller_id, min(transaction_date) AS watchlisted_on
  FROM (SELECT * FROM ${known_sales}
        QUALIFY sum(points) OVER (PARTITION BY seller_id ORDER BY transaction_date) > 10)
  GROUP BY ALL
)
SELECT seller_id, total_txns, refund_rate_pct, risk_score, risk_tier, watchlisted_on
FROM ${seller_reconciliation} LEFT JOIN listed USING (seller_id)
