SELECT * FROM ${flagged_sales} WHERE abs_discrepancy > 0
ORDER BY abs_discrepancy DESC, transaction_id
