SELECT s.seller_id, seller_name, tier,
       max(transaction_date) AS last_sale_date,
       (DATE '2024-12-31' - last_sale_date)::INT AS idle_days,
       count(transaction_id) AS total_txns,
       sum(if(status = 'On Hold', net_payout, 0)) AS held_amount
FROM sellers s
LEFT JOIN payout_ledger l ON l.seller_id = s.seller_id AND transaction_date <= DATE '2024-12-31'
GROUP BY s.seller_id, seller_name, tier
HAVING total_txns = 0 OR idle_days >= 92
