"""Structured Streaming versions of the ingestion jobs, restartable from their checkpoints."""
