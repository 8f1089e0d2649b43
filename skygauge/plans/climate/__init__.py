"""Weather summaries computed from archived observations."""
