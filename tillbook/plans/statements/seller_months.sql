-- The totals of each seller and month, from which five of the standing statements are rolled up.
SELECT seller_id,
       month,
       count(*) AS sales,
       sum(gmv) AS gmv,
       sum(commission_amount) AS commission,
       sum(refund_amount) AS refunds,
       sum(net_payout) AS payout,
       sum(cast(commission_rate AS DECIMAL(8, 4))) AS rates,
       count_if(status = 'Discrepancy') AS discrepancies,
       count_if(status = 'On Hold') AS holds,
       count_if(status = 'Pending') AS pending,
       sum(abs(discrepancy_amount)) FILTER (WHERE status = 'Discrepancy') AS errors
FROM payout_ledger
GROUP BY seller_id, month
