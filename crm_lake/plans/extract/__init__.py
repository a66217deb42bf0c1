"""Extraction jobs: read the provider's API with cursor-based pagination and save the responses."""
