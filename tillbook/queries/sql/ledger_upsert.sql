WITH settled AS ${settle_ledger}
SELECT transaction_id, seller_id, month, gmv, commission_amount, net_payout, status, merge_action
FROM (
  SELECT *, 'kept' AS merge_action FROM payout_ledger ANTI JOIN settled USING (transaction_id)
  UNION ALL BY NAME
  SELECT *, 'updated' AS merge_action FROM settled SEMI JOIN payout_ledger USING (transaction_id)
  UNION ALL BY NAME
  SELECT *, 'inserted' AS merge_action FROM settled ANTI JOIN payout_ledger USING (transaction_id)
)
