WITH owed AS (
  SELECT l.seller_id,
         (DATE '2024-12-31' - transaction_date)::INT AS age,
         net_payout - coalesce(paid, 0) AS amount
  FROM payout_ledger l
  LEFT JOIN (SELECT transaction_id, sum(paid_amount) AS paid FROM ${paid_payments}
             WHERE paid_at < TIMESTAMP '2025-01-01' GROUP BY ALL) USING (transaction_id)
  WHERE status IN ('Processed', 'Discrepancy', 'Pending') AND age >= 0 AND amount > 0
)
SELECT seller_id,
       count(*) AS open_sales,
       max(age) AS oldest_days,
       sum(if(age <= 30, amount, 0)) AS open_0_30,
       sum(if(age BETWEEN 31 AND 60, amount, 0)) AS open_31_60,
       sum(if(age BETWEEN 61 AND 90, amount, 0)) AS open_61_90,
       sum(if(age > 90, amount, 0)) AS open_over_90,
       sum(amount) AS open_total
FROM owed
GROUP BY ALL
