"""Data sources and sinks: topics, the JSON lake, tables on shared storage and databases."""
