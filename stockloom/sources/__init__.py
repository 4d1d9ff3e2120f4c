"""Input readers for declared tables, spreadsheet workbooks and JSON state files."""
