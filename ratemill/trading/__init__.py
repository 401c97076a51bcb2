"""The hourly deal ledger and related performance and risk metrics."""
