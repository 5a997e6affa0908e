SELECT transaction_id, commission_rate FROM ${settle_ledger}
