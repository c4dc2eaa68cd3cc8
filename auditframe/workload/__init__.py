"""Workload reporting: conform metric feeds to a common schema and pivot them by employee."""
