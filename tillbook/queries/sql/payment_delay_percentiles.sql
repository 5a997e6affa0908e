WITH delays AS (
  SELECT tier, s.payment_method, min(paid_at::DATE - transaction_date)::INT AS days
  FROM ${known_sales} s JOIN ${paid_payments} USING (transaction_id)
  WHERE paid_amount > 0
  GROUP BY transaction_id, tier, s.payment_method
)
SELECT tier, payment_method,
       count(*) AS paid_sales,
       list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS p50_days,
       list(days ORDER BY days)[(90 * count(*) + 99) // 100] AS p90_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days,
       max(days) AS max_days
FROM delays
GROUP BY tier, payment_method
