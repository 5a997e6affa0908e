SELECT transaction_id, commission_amount FROM ${settle_ledger}
