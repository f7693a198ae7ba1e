"""Structured Streaming table sources and fault-tolerant sinks."""
