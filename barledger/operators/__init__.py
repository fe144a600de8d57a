"""DataFrame -> DataFrame operators on bars, daily rows, ledgers and reports."""
