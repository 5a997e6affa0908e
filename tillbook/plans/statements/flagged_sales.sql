-- The sales in discrepancy status. The salt spreads those of one seller over many tasks.
SELECT transaction_id, seller_id, month, gmv, net_payout, discrepancy_amount,
       pmod(hash(transaction_id), :salts) AS salt
FROM payout_ledger
WHERE status = 'Discrepancy'
