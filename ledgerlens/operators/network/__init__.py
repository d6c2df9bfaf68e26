"""Graph analyses of the account network: clustering accounts and tracing illicit funds."""
