"""Structured Streaming jobs. Each starts a query on an input stream and can be safely stopped and restarted."""
