"""Output storage: shared scratch space, CSV files, and published and maintained tables."""
