SELECT * FROM ${flagged_sales} WHERE discrepancy_amount < 0
ORDER BY abs_discrepancy DESC, transaction_id
