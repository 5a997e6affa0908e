WITH paid AS ${paid_payments},
lost AS (
  SELECT *, nullif(upper(regexp_extract(narration, '[Tt][Xx][Nn][0-9]+')), '') AS narrated
  FROM paid WHERE transaction_id IS NULL
),
clues AS (
  SELECT payment_id, named.transaction_id AS named_id,
         count(o.transaction_id) AS found, min(o.transaction_id) AS found_id
  FROM lost
  LEFT JOIN payout_ledger named ON named.transaction_id = narrated
  LEFT JOIN (FROM payout_ledger ANTI JOIN paid USING (transaction_id)) o
    ON o.seller_id = lost.seller_id
   AND o.net_payout = paid_amount
   AND paid_at::DATE - o.transaction_date BETWEEN 0 AND 30
  GROUP BY ALL
)
SELECT payment_id,
       CASE WHEN named_id IS NOT NULL THEN 'narration' WHEN found = 0 THEN 'none'
            WHEN found = 1 THEN 'amount' ELSE 'ambiguous' END AS match_kind,
       if(named_id IS NULL, found, 1) AS candidates,
       coalesce(named_id, if(found = 1, found_id, NULL)) AS transaction_id
FROM clues
