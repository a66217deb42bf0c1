"""Models built from lake data. Each is trained across the cluster and saved for later scoring."""
