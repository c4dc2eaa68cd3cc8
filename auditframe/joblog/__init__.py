"""Event logging and reporting for job runs."""
