SELECT count(*) AS transactions,
       (SELECT count(DISTINCT transaction_id) FROM raw_transactions) - count(*) AS rejected,
       (SELECT count(*) FROM sellers) AS sellers,
       count(*) FILTER (is_flagged) AS flagged_rows,
       round((100 * flagged_rows / nullif(transactions, 0))::DECIMAL(38, 9), 2) AS flagged_pct,
       coalesce(sum(gmv), 0) AS total_gmv,
       coalesce(sum(net_payout), 0) AS total_net_payout
FROM ${settled_revisions}
WHERE is_latest
