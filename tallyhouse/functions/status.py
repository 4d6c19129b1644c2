"""Order status text: the nine canonical statuses and how raw text maps to them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order statuses the shop's source system defines, in its own order.
CANONICAL_STATUSES = (
    "COMPLETE",
    "PENDING_PAYMENT",
    "PROCESSING",
    "PENDING",
    "CLOSED",
    "ON_HOLD",
    "SUSPECTED_FRAUD",
    "CANCELED",
    "PAYMENT_REVIEW",
)

UNKNOWN = "UNKNOWN"


def clean_status(col: Column | str) -> Column:
    """Trim surrounding spaces and upper-case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def canonical_status(col: Column | str) -> Column:
    """The canonical status, or 'UNKNOWN' for NULL and anything outside the nine."""
    cleaned = clean_status(col)
    return F.when(cleaned.isin(*CANONICAL_STATUSES), cleaned).otherwise(F.lit(UNKNOWN))
