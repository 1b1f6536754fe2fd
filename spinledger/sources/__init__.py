"""Data sources and sinks: input tables, CSV folders, topics and stored tables."""
