"""Data sources and sinks: schemas, readers, writers and table storage."""
