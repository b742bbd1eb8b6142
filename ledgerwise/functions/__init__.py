"""Column expressions used by the operators: tracker cell parsing and rule tables."""

from ledgerwise.functions.cells import (
    blank_to_empty,
    decimal_text,
    digits_number,
    digits_overflow,
    parse_date_text,
)
from ledgerwise.functions.rules import (
    BOUNCE_CATEGORIES,
    CUSTOMER_FAULT_CATEGORIES,
    bounce_category,
    customer_fault,
    differs,
)

__all__ = [
    "BOUNCE_CATEGORIES",
    "CUSTOMER_FAULT_CATEGORIES",
    "blank_to_empty",
    "bounce_category",
    "customer_fault",
    "decimal_text",
    "differs",
    "digits_number",
    "digits_overflow",
    "parse_date_text",
]
