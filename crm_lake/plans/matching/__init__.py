"""Record linkage and entity resolution."""
