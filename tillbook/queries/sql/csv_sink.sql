-- CSV does not tell an empty text from null.
SELECT * REPLACE (nullif(transaction_id, '') AS transaction_id,
                  nullif(seller_id, '') AS seller_id,
                  nullif(month, '') AS month,
                  nullif(status, '') AS status,
                  nullif(payment_method, '') AS payment_method)
FROM payout_ledger
