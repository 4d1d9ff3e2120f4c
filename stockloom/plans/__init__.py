"""Job definitions. Each takes a Spark session and a source, and returns a DataFrame.

A source is a directory of input tables or an :class:`~stockloom.inventory.Inventory`. Jobs that
publish output also take ``output_dir``; without it they do a dry run into a temporary directory.
The ``.sql`` file named after a job is an independent reference implementation used by the tests.
"""
