"""Structured Streaming jobs that update outputs incrementally as reports and workbooks arrive.

Each job processes the available files and returns its output table. When rerun with the same output
folder, it resumes from its checkpoint. State is stored in tables rather than bounded by a
watermark, because a report may arrive days late and must still be processed.
"""
