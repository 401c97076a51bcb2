"""Data sources and sinks: files, stored tables, queues and databases."""
