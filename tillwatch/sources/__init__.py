"""Data sources and sinks: inputs, persisted tables and scratch storage."""
