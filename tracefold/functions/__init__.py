"""Column expressions: splitting, fingerprints, date texts and store keys."""
