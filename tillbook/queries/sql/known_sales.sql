-- The ledger's sales of registered sellers, with the seller's profile and the sale's risk points.
SELECT *,
       CASE status WHEN 'Discrepancy' THEN 3 WHEN 'On Hold' THEN 2 WHEN 'Pending' THEN 1 ELSE 0 END
         AS points
FROM payout_ledger JOIN sellers USING (seller_id)
