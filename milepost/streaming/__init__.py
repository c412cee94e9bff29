"""Structured Streaming building blocks: running queries, exactly-once sinks, state and progress."""
