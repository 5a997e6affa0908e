-- Each month's volume, money totals and discrepancies, over all sales.
SELECT month,
       count(seller_id) AS active_sellers,
       sum(sales) AS total_transactions,
       cast(sum(gmv) AS DECIMAL(28, 2)) AS total_gmv,
       cast(sum(commission) AS DECIMAL(28, 2)) AS total_commission,
       cast(sum(payout) AS DECIMAL(28, 2)) AS total_net_payout,
       percent(sum(payout), sum(gmv)) AS payout_ratio_pct,
       sum(discrepancies) AS discrepancy_count,
       cast(coalesce(sum(errors), 0) AS DECIMAL(28, 2)) AS discrepancy_value
FROM seller_months
GROUP BY month
ORDER BY month
