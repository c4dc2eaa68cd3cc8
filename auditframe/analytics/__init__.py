"""Audit analytics: sample weights, approval graph analysis and baseline models."""
