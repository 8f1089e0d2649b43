"""Structured Streaming jobs: the poller, the consumer and materialized views of the topic."""
