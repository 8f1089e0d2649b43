"""Models trained on the observation archive."""
