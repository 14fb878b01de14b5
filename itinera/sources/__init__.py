"""Data sources and sinks: delivered files, raw tables, lookups and the warehouse."""
