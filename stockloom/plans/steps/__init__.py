"""Individual steps of the daily job, exposed as standalone jobs for debugging.

Each job stops after a single step and returns the daily job's intermediate result at that point.
They apply the same operators as the full run, so an unexpected value can be traced back to the
step that produced it.
"""
