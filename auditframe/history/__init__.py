"""Audit history: maintenance and validation of the stored result tables."""
