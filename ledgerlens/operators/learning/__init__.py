"""Transfer-level and account-level machine learning models trained on the ledger."""
