"""Data sources and sinks: tables, landing files and the provider API."""
