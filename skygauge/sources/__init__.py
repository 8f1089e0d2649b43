"""Data sources and sinks: tables, topics, databases and the weather provider."""
