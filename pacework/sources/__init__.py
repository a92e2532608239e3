"""Table readers, the landing envelope and the raw archive."""
