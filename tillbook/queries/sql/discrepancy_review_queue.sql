SELECT transaction_id, seller_id, seller_name, tier, month, gmv, net_payout, discrepancy_amount,
       discrepancy_type, abs_discrepancy AS abs_impact
FROM ${flagged_sales}
ORDER BY abs_impact DESC NULLS LAST, transaction_id
