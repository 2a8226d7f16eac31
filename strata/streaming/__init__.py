"""Checkpointed streams: file and table sources, table sinks, retry-safe micro-batch state."""
