WITH states AS (
  SELECT seller_id, NULL::TIMESTAMP AS valid_from, true AS registered, tier FROM sellers
  UNION ALL
  SELECT seller_id, changed_at, change_type = 'upsert', if(change_type = 'upsert', tier, NULL)
  FROM seller_updates
  WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY seller_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
  SELECT * FROM states
  WINDOW by_time AS (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST)
  QUALIFY registered != lag(registered, 1, false) OVER by_time
       OR tier IS DISTINCT FROM lag(tier) OVER by_time
),
periods AS (
  SELECT *,
         lead(valid_from) OVER (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST) AS valid_to
  FROM turns
)
SELECT seller_id,
       (row_number() OVER (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST))::INT
         AS period_no,
       tier, valid_from, valid_to
FROM periods
WHERE registered
