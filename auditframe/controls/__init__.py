"""Audit controls: source data quality, coverage gaps and payout limit checks."""
