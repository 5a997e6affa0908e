WITH sold AS (
  SELECT seller_id, month, count(*) AS sales, sum(gmv) AS gmv,
         sum(commission_amount) AS commission, sum(net_payout) AS payout
  FROM payout_ledger GROUP BY ALL
),
sent AS (
  SELECT seller_id, strftime(paid_at, '%Y-%m') AS month, sum(paid_amount) AS transferred
  FROM ${paid_payments} GROUP BY ALL
),
months AS (
  SELECT seller_id, month, coalesce(sales, 0) AS transactions, coalesce(gmv, 0) AS total_gmv,
         coalesce(commission, 0) AS total_commission, coalesce(payout, 0) AS earned,
         coalesce(transferred, 0) AS paid
  FROM sold FULL JOIN sent USING (seller_id, month)
  WHERE seller_id IS NOT NULL
)
SELECT seller_id, month, transactions, total_gmv, total_commission,
       coalesce(sum(earned - paid) OVER earlier, 0) AS opening_balance,
       earned, paid,
       opening_balance + earned - paid AS closing_balance
FROM months
WINDOW earlier AS (PARTITION BY seller_id ORDER BY month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
