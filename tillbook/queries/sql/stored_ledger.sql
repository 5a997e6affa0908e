SELECT * FROM payout_ledger
