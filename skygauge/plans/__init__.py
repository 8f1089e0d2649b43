"""Batch jobs, grouped by subsystem."""
