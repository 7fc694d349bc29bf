"""Data sources and sinks: catalog tables, files and relational databases."""
