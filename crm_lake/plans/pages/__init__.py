"""Read and audit captured pages without loading them."""
