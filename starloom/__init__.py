"""Starloom: build, validate and report on a sales star schema with Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
