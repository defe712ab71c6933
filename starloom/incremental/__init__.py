"""Incrementally update the warehouse from a change feed, without a full rebuild."""
