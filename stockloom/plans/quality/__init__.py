"""Data quality checks that report what cleaning drops, alters or masks, for fixing upstream."""
