WITH RECURSIVE uses AS (
  SELECT DISTINCT seller_id, account_ref FROM bank_payments
  WHERE seller_id IS NOT NULL AND account_ref IS NOT NULL
),
reach AS (
  SELECT seller_id, account_ref FROM uses
  UNION
  SELECT reach.seller_id, onward.account_ref
  FROM reach
  JOIN uses sharer ON sharer.account_ref = reach.account_ref
  JOIN uses onward ON onward.seller_id = sharer.seller_id
),
members AS (
  SELECT reach.seller_id,
         min(uses.seller_id) AS group_id,
         count(DISTINCT uses.seller_id) AS group_size,
         count(DISTINCT account_ref) AS group_accounts
  FROM reach JOIN uses USING (account_ref)
  GROUP BY ALL
),
scores AS (
  SELECT seller_id,
         sum(CASE status WHEN 'Discrepancy' THEN 3 WHEN 'On Hold' THEN 2 WHEN 'Pending' THEN 1 END)
           AS points
  FROM payout_ledger
  GROUP BY ALL
)
SELECT members.*,
       coalesce(points, 0)::BIGINT AS risk_points,
       (sum(coalesce(points, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_risk_points
FROM members LEFT JOIN scores USING (seller_id)
WHERE group_size > 1
