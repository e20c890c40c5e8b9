"""Data sources and sinks. Paths and connection settings are always supplied by the caller."""
