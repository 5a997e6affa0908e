-- The known sales in discrepancy status, whatever their amount.
SELECT transaction_id, seller_id, seller_name, tier, category, region, month, transaction_date,
       gmv, commission_amount, refund_amount, net_payout, discrepancy_amount,
       if(discrepancy_amount > 0, 'Overpayment', 'Underpayment') AS discrepancy_type,
       abs(discrepancy_amount) AS abs_discrepancy
FROM ${known_sales}
WHERE status = 'Discrepancy'
