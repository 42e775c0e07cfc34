"""Structured Streaming forms of the operators: changelogs, durable running values, sinks."""
