WITH revisions AS (
  SELECT *, max(revision) OVER (PARTITION BY transaction_id) AS last_revision
  FROM (SELECT *, count(*) AS deliveries FROM raw_transactions GROUP BY ALL)
)
SELECT sent_at::DATE AS sent_date,
       sum(deliveries)::BIGINT AS delivered,
       sum(deliveries - 1)::BIGINT AS copies,
       count(*) FILTER (revision < last_revision) AS superseded,
       count(*) FILTER (transaction_date IS NULL OR gmv IS NULL) AS unsettleable,
       count(*) FILTER (s.seller_id IS NULL) AS unknown_seller,
       count(*) FILTER (gmv < 0 OR refund_amount > gmv) AS bad_amount,
       count(*) FILTER (coalesce(payment_method, '') NOT IN ('NEFT', 'IMPS', 'UPI', 'RTGS'))
         AS bad_method,
       count(*) FILTER (coalesce(is_flagged, false) = (coalesce(discrepancy_amount, 0) = 0))
         AS flag_mismatch,
       count(*) FILTER (sent_at::DATE - transaction_date > 7) AS late
FROM revisions r LEFT JOIN sellers s ON s.seller_id = r.seller_id
GROUP BY ALL
