"""Storage utilities: shared scratch space, atomically written output folders and CSV exports."""
