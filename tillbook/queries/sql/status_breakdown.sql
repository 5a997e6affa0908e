SELECT status,
       count(*) AS transactions,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 9), 2) AS share_pct
FROM payout_ledger
GROUP BY status
ORDER BY transactions DESC, status
