"""The deal report and related sales metrics."""
