SELECT transaction_id, seller_name, tier, discrepancy_amount, discrepancy_type AS type
FROM ${flagged_sales}
ORDER BY abs_discrepancy DESC NULLS LAST, transaction_id
