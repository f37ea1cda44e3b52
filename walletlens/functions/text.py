"""Label normalization and parsing of free-form outcome values."""

from __future__ import annotations

import re

# Outcome values that mark a customer as declining (case-insensitive).
POSITIVE_OUTCOMES = ("declining", "1", "true", "yes")

_SEPARATORS = "[^a-z0-9]+"
_PADDING = r"\p{IsWhite_Space}*+"
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def slug(label: str) -> str:
    """Normalize a label for use in a column name: 'Cash & UPI' becomes 'cash_upi'."""
    return re.sub(_SEPARATORS, "_", label.lower()).strip("_")


def slugify_column(label: str) -> str:
    """Build the SQL equivalent of ``slug`` for a column of labels."""
    return f"trim(BOTH '_' FROM regexp_replace(lower({label}), '{_SEPARATORS}', '_'))"


def is_positive_outcome(text: str) -> str:
    """Check whether the text is a positive outcome, ignoring case and surrounding Unicode whitespace."""
    outcome_pattern = "|".join(POSITIVE_OUTCOMES)
    return rf"coalesce({text} RLIKE r'(?i)\A{_PADDING}(?:{outcome_pattern}){_PADDING}\z', false)"


def parse_long(text: str) -> str:
    """Parse a decimal number and truncate it toward zero. Non-numeric text and 64-bit overflow yield null."""
    number = (
        rf"regexp_extract({text}, r'\A{_PADDING}({_DECIMAL_NUMBER}){_PADDING}\z', 1)"
    )
    scientific_expr = f"try_cast(try_cast({number} AS decimal(38, 18)) AS bigint)"
    fixed_point_expr = f"try_cast(substring_index({number}, '.', 1) AS bigint)"
    return f"if({number} RLIKE '[eE]', {scientific_expr}, {fixed_point_expr})"
