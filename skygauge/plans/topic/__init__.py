"""Jobs that inspect the message topic or republish to it."""
