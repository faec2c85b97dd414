"""Table schemas, readers and CSV sinks."""
