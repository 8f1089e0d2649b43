"""Data quality jobs for the observation archive."""
