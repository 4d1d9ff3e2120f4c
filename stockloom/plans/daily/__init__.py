"""The daily job, plus a standalone job for each of its outputs."""
