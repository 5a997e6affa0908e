SELECT risk_tier, count(seller_id) AS sellers
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Critical')) bands(severity, risk_tier)
LEFT JOIN ${seller_reconciliation} USING (risk_tier)
GROUP BY risk_tier, severity
ORDER BY sellers DESC, severity
