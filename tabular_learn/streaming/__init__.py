"""Structured Streaming jobs: micro-batch ingestion with checkpointed, restartable progress."""
