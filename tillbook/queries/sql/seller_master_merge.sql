WITH last_changes AS (
  SELECT * FROM seller_updates
  WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT seller_id, seller_name, category, tier, region, onboarding_date
FROM last_changes WHERE change_type = 'upsert'
UNION ALL BY NAME
SELECT * FROM sellers ANTI JOIN last_changes USING (seller_id)
