"""Data sources and sinks: tables, topics and the landing directory."""
