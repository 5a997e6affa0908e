SELECT DISTINCT *,
       if(transaction_date IS NULL, 'missing_transaction_date', 'missing_gmv') AS reason
FROM raw_transactions
QUALIFY revision = max(revision) OVER (PARTITION BY transaction_id)
    AND (transaction_date IS NULL OR gmv IS NULL)
