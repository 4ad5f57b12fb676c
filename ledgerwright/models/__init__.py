"""Models trained on ledger data, for cases that the account rules cannot determine."""
