"""Incremental reports on Structured Streaming (``incremental``) and their
run-to-end jobs (``jobs``)."""
