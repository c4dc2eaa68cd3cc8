"""The monthly audit: employee roster, case eligibility and the sampling job."""
