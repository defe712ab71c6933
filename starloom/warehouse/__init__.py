"""The star schema: dimensions, facts, the table catalog and per-run audit records."""
