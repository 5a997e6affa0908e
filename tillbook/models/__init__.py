"""Models trained on the ledger. Those with a cutoff never train on sales on or after it."""
