"""Jobs that analyze stock history across daily snapshots and successive reports."""
