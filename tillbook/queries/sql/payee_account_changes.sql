SELECT seller_id, account_ref,
       lag(account_ref) OVER (PARTITION BY seller_id ORDER BY min(paid_at), account_ref)
         AS previous_account,
       min(paid_at) AS first_paid_at,
       count(*) AS payments,
       sum(paid_amount) AS paid_amount,
       count(*) OVER (PARTITION BY account_ref) - 1 AS other_sellers
FROM ${paid_payments} p
WHERE p.paid_amount > 0 AND seller_id IS NOT NULL AND account_ref IS NOT NULL
GROUP BY seller_id, account_ref
QUALIFY previous_account IS NOT NULL
