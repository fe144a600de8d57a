"""Sources and sinks: delivered CSV files, the ledger and the report store."""
