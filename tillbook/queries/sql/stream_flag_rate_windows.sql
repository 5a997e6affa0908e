WITH placed AS (
  SELECT *,
         time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM (SELECT DISTINCT * FROM raw_transactions WHERE revision = 1)
)
SELECT window_start, payment_method,
       count(*) AS transactions,
       count(*) FILTER (is_flagged) AS flagged,
       round((100 * flagged / transactions)::DECIMAL(38, 9), 2) AS flagged_pct,
       coalesce(sum(abs(discrepancy_amount)) FILTER (is_flagged), 0) AS flagged_value
FROM placed
GROUP BY window_start, payment_method
