WITH RECURSIVE days AS (
  SELECT seller_id, transaction_date, sum(net_payout) AS day_net,
         row_number() OVER (PARTITION BY seller_id ORDER BY transaction_date) AS nth
  FROM payout_ledger
  WHERE seller_id IS NOT NULL
  GROUP BY seller_id, transaction_date
),
walk AS (
  SELECT *, 0::DECIMAL(38, 2) AS debt_in FROM days WHERE nth = 1
  UNION ALL
  SELECT days.*, greatest(walk.debt_in - walk.day_net, 0)
  FROM walk JOIN days ON days.seller_id = walk.seller_id AND days.nth = walk.nth + 1
)
SELECT seller_id, transaction_date, day_net, debt_in,
       greatest(day_net - debt_in, 0) AS payable,
       greatest(debt_in - day_net, 0) AS debt_out
FROM walk
