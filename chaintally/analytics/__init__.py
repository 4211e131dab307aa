"""Reports built from the ledger logs for a block explorer's address, token and network pages."""
