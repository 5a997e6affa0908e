-- CSV does not tell an empty text from null.
SELECT * REPLACE (nullif(seller_id, '') AS seller_id,
                  nullif(seller_name, '') AS seller_name,
                  nullif(tier, '') AS tier,
                  nullif(category, '') AS category,
                  nullif(region, '') AS region)
FROM ${seller_reconciliation}
