"""DataFrame operators: normalisation, versions, table maintenance, checks and analytics."""
