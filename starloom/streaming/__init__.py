"""Structured Streaming jobs that keep warehouse tables up to date.

Rows may arrive out of order, years late or duplicated, and none may be lost. A watermark would drop late data,
and a single order dated 2102 would advance it past all other rows. These jobs therefore keep most of their state
in stored tables, and replaying a micro-batch is idempotent.

Each job takes streaming DataFrames in the source tables' schemas and returns the started query. By default
it processes all available data and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
"""
