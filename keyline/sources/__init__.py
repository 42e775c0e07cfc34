"""Record-log sources and sinks: envelope tables, file topics, the schema registry."""
