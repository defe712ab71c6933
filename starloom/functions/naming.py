"""Convert between the order system's header names and warehouse column names."""

from __future__ import annotations

import re

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+")
_ACRONYMS = {"id", "url"}


def snake_case(header: str) -> str:
    """Convert a header to snake_case, e.g. ``BillToCustomerID`` to ``bill_to_customer_id``."""
    return _WORD_BOUNDARY.sub("_", header).lower()


def header_case(column: str) -> str:
    """Convert a column name to PascalCase with uppercase acronyms, e.g. ``website_url`` to ``WebsiteURL``."""
    return "".join(
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in column.split("_")
    )
