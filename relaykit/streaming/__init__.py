"""Structured Streaming versions of the relay jobs (checkpointed, restartable,
late rows never dropped)."""
