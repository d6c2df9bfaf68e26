"""Role-based views of the ledger and the standard report for each role."""
