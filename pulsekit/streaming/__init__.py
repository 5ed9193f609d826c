"""Structured Streaming over the transaction feed, and jobs that run it to the end."""
