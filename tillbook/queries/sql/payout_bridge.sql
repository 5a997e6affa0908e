WITH months AS (
  SELECT seller_id, date_trunc('month', transaction_date) AS start, sum(net_payout) AS payout
  FROM payout_ledger
  GROUP BY ALL
),
moves AS (
  SELECT coalesce(this.start, earlier.start + INTERVAL 1 MONTH) AS start,
         coalesce(earlier.payout, 0) AS was,
         coalesce(this.payout, 0) AS became,
         CASE WHEN this.start IS NULL THEN 'lapsed'
              WHEN this.start = min(this.start) OVER (PARTITION BY this.seller_id) THEN 'new'
              WHEN earlier.start IS NULL THEN 'returning'
              WHEN became >= was THEN 'growing'
              ELSE 'shrinking' END AS reason
  FROM months this
  FULL JOIN months earlier
    ON earlier.seller_id IS NOT DISTINCT FROM this.seller_id
   AND earlier.start + INTERVAL 1 MONTH = this.start
)
SELECT strftime(start, '%Y-%m') AS month,
       sum(was) AS opening_payout,
       sum(if(reason = 'new', became, 0)) AS new_payout,
       sum(if(reason = 'returning', became, 0)) AS returning_payout,
       sum(if(reason = 'growing', became - was, 0)) AS growing_payout,
       sum(if(reason = 'shrinking', became - was, 0)) AS shrinking_payout,
       sum(if(reason = 'lapsed', -was, 0)) AS lapsed_payout,
       sum(became) AS closing_payout
FROM moves
WHERE start <= (SELECT max(start) FROM months)
GROUP BY ALL
ORDER BY month
