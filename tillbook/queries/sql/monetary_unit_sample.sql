WITH lined_up AS (
  SELECT transaction_id, seller_id, net_payout,
         sum(net_payout) OVER (ORDER BY transaction_id) AS cumulative_payout
  FROM payout_ledger
  WHERE net_payout > 0
),
points AS (
  SELECT unnest(generate_series(50000, floor(max(cumulative_payout))::BIGINT, 100000)) AS point
  FROM lined_up
)
SELECT lined_up.*, count(*) AS hits
FROM lined_up JOIN points ON point > cumulative_payout - net_payout AND point <= cumulative_payout
GROUP BY ALL
