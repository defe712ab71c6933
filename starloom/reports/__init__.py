"""Business reports over the star schema, and their export."""
