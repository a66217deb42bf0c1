"""Data quality: property profiling and referential integrity checks."""
