SELECT transaction_id, revision, seller_id, sent_at, discrepancy_amount, net_payout,
       if(discrepancy_amount > 0, 'Overpayment', 'Underpayment') AS discrepancy_type,
       'HIGH' AS severity
FROM ${settled_revisions}
WHERE is_flagged AND net_payout >= 0 AND abs(discrepancy_amount) > 400
