"""Structured Streaming jobs: the running monthly energy flow and the incremental upload ingest."""
