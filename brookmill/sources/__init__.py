"""Data sources: stored datasets, text files, number sequences, templates and lookup services."""
