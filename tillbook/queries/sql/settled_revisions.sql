-- Every distinct, complete revision of the feed, settled; is_latest marks a sale's last revision.
WITH revisions AS (
  SELECT *, revision = max(revision) OVER (PARTITION BY transaction_id) AS is_latest
  FROM (SELECT DISTINCT * FROM raw_transactions)
),
filled AS (
  SELECT r.* REPLACE (coalesce(shipping_fee, 0) AS shipping_fee,
                      coalesce(refund_amount, 0) AS refund_amount,
                      coalesce(discrepancy_amount, 0) AS discrepancy_amount),
         strftime(transaction_date, '%Y-%m') AS month,
         CASE tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12
                   ELSE 0.15 END::DECIMAL(5, 4) AS commission_rate
  FROM revisions r LEFT JOIN sellers USING (seller_id)
  WHERE transaction_date IS NOT NULL AND gmv IS NOT NULL
)
SELECT *,
       round_even(gmv::DECIMAL(28, 2) * commission_rate, 2)::DECIMAL(18, 2) AS commission_amount,
       (gmv - commission_amount - shipping_fee - refund_amount + discrepancy_amount)::DECIMAL(18, 2)
         AS net_payout,
       CASE WHEN net_payout < 0 THEN 'On Hold' WHEN is_flagged THEN 'Discrepancy'
            WHEN is_pending THEN 'Pending' ELSE 'Processed' END AS status
FROM filled
