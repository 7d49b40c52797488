"""Data sources and sinks: input tables, the message topic and output tables."""
