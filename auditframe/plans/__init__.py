"""Sampling plans: audit quotas, their allocation across stages, and case sampling."""
