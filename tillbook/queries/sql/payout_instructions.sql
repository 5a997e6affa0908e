WITH entries AS (
  SELECT seller_id, net_payout FROM payout_ledger
  WHERE transaction_date <= DATE '2024-12-31'
    AND (status IN ('Processed', 'Discrepancy') OR status = 'On Hold' AND net_payout < 0)
  UNION ALL BY NAME
  SELECT * FROM ${paid_payments} WHERE paid_at < TIMESTAMP '2025-01-01'
),
accounts AS (
  SELECT seller_id,
         coalesce(sum(net_payout), 0) AS earned,
         coalesce(sum(paid_amount), 0) AS paid,
         earned - paid AS balance,
         last(account_ref ORDER BY paid_at, payment_id)
           FILTER (paid_amount > 0 AND account_ref IS NOT NULL) AS account_ref
  FROM entries
  WHERE seller_id IS NOT NULL
  GROUP BY seller_id
)
SELECT seller_id, earned, paid, balance,
       CASE WHEN balance < 0 THEN 'recover'
            WHEN seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'unregistered'
            WHEN account_ref IS NULL THEN 'no_account'
            ELSE 'pay' END AS action,
       account_ref
FROM accounts
WHERE balance != 0
