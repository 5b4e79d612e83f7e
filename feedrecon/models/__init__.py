"""Estimates and models fitted on feed deliveries, master data and manual review decisions."""
