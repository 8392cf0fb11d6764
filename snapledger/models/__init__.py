"""Models trained on a snapshot series."""
