SELECT payment_method,
       count(*) AS transactions,
       sum(net_payout) AS total_net_payout,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 9), 2) AS share_pct
FROM payout_ledger
GROUP BY payment_method
ORDER BY transactions DESC, payment_method NULLS FIRST
