SELECT month,
       count(*) FILTER (NOT is_after) AS transactions_before,
       count(*) FILTER (is_after) AS transactions_after,
       count(DISTINCT seller_id) FILTER (is_after) AS sellers_after,
       sum(if(is_after, 0, net_payout)) AS payout_before,
       sum(if(is_after, net_payout, 0)) AS payout_after,
       payout_after - payout_before AS payout_change
FROM (
  SELECT month, seller_id, net_payout, false AS is_after FROM payout_ledger
  UNION ALL
  SELECT month, seller_id, net_payout, true FROM ${ledger_upsert}
)
GROUP BY month
