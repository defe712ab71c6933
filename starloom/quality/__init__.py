"""Data quality checks for the source tables, each change batch and the final star schema."""
