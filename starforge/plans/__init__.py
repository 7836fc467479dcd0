"""The retail pipeline composed from the generic operators, and its jobs."""
