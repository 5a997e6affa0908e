SELECT transaction_id, month FROM ${settle_ledger}
