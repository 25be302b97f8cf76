"""DataFrame operators: indicators, strategy layers, ledger and statistics."""
