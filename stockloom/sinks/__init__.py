"""Output sinks.

Each sink writes to a hidden staging folder, then commits by renaming it to an unused name. Readers
therefore never see partial output, and published data is never modified or deleted. Concurrent
writers to the same output are not supported.
"""
