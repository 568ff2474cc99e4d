"""Structured Streaming jobs: the restartable report consumer, topic landing and file ingest."""
