SELECT transaction_id, status FROM ${settle_ledger}
