WITH RECURSIVE attempts AS (SELECT DISTINCT * FROM bank_payments),
linked AS (
  SELECT child.*, parent.payment_id AS parent_id
  FROM attempts child
  LEFT JOIN attempts parent ON parent.payment_id = child.retry_of AND parent.paid_at < child.paid_at
),
walk AS (
  SELECT payment_id, payment_id AS root, 0 AS links FROM linked WHERE parent_id IS NULL
  UNION ALL
  SELECT linked.payment_id, root, links + 1 FROM walk JOIN linked ON parent_id = walk.payment_id
)
SELECT root AS root_payment_id,
       max(seller_id) FILTER (links = 0) AS seller_id,
       count(*) AS attempts,
       max(links) AS depth,
       min(paid_at) AS first_at,
       max(paid_at) AS last_at,
       count(*) FILTER (outcome = 'Paid') AS paid_attempts,
       sum(if(outcome = 'Paid', paid_amount, 0)) AS paid_amount
FROM walk JOIN attempts USING (payment_id)
GROUP BY root
HAVING count(*) > 1
