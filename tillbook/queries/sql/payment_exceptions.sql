WITH compared AS (
  SELECT transaction_id, l.seller_id, status,
         if(status IN ('Processed', 'Discrepancy'), net_payout, 0) AS due_amount,
         count(payment_id) AS payments,
         coalesce(sum(paid_amount), 0) AS paid,
         bool_or(p.seller_id != l.seller_id) AS misdirected
  FROM payout_ledger l
  FULL JOIN (FROM ${paid_payments} WHERE transaction_id IS NOT NULL) p USING (transaction_id)
  GROUP BY ALL
)
SELECT transaction_id, seller_id,
       CASE WHEN status IS NULL THEN 'unknown_sale'
            WHEN misdirected THEN 'wrong_seller'
            WHEN payments = 0 AND due_amount != 0 THEN 'unpaid'
            WHEN status NOT IN ('Processed', 'Discrepancy') AND paid != 0 THEN 'not_due'
            WHEN paid > due_amount THEN 'overpaid'
            WHEN paid < due_amount THEN 'underpaid'
       END AS exception_type,
       due_amount, payments, paid AS paid_amount, paid - due_amount AS difference
FROM compared
WHERE exception_type IS NOT NULL
