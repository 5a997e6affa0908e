SELECT transaction_id, net_payout FROM ${settle_ledger}
