"""Spark jobs that load paginated, multi-tenant CRM records into a Parquet history table and report on it."""
