"""Change tracking and table maintenance for the load history."""
