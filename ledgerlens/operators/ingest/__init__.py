"""Ingest raw lines into transfers, banks, accounts and pattern links."""
