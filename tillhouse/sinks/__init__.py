"""Data sinks: partitioned tables and individually named files."""
