"""Rule tables: bounce-reason categories and null-safe comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounce-reason categories in test order (first match wins): category name, Java regex
# searched anywhere in the free text, and whether the bounce is the customer's fault.
BOUNCE_CATEGORIES = (
    ("Insufficient Funds", "[Ii]nsufficient", True),
    ("Connectivity", "onnectivity", False),
    ("Other Reasons", "[Oo]thers", False),
    ("Signature Mismatch", "[Ss]ignature", True),
    ("Exceeds Arrangement", "(?i)exceed", True),
    ("Words_Figures Differ", "mount|[Ww]ords|[Dd]iffer", False),
    ("Wrong Date", "[Dd]ate", False),
    ("Customer Blocked", "[Bb]lock", True),
    ("Drawer Issue", "[Dd]raw", True),
)

CUSTOMER_FAULT_CATEGORIES = tuple(name for name, _, fault in BOUNCE_CATEGORIES if fault)

# Text given to a blank bounce reason.
BLANK_REASON = "NA"


def bounce_category(text: Column) -> Column:
    """Category of a free-text bounce reason; blank gives ``NA``, no match keeps the text."""
    raw = F.coalesce(text, F.lit(""))
    expr = F.when(raw == "", F.lit(BLANK_REASON))
    for name, pattern, _ in BOUNCE_CATEGORIES:
        expr = expr.when(raw.rlike(pattern), F.lit(name))
    return expr.otherwise(raw)


def customer_fault(category: Column) -> Column:
    """1 when the category is blamed on the customer, else 0."""
    return F.coalesce(category.isin(*CUSTOMER_FAULT_CATEGORIES), F.lit(False)).cast("int")


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: NULL equals NULL and differs from any value."""
    return ~a.eqNullSafe(b)
