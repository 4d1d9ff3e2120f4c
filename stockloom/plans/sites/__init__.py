"""Jobs that process raw files from branch sites: workbooks and JSON state."""
