"""Readers and storage for CSV deliveries, the master, the ledger and the reports."""
