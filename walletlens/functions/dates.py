"""Strict date parsing and fiscal calendar expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

# 1678 to 2261: the full years within the nanosecond timestamp range, so every date also loads into pandas.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"


def date_literal(value: date | None) -> str:
    return f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS date)"


def parse_day_first(text: str) -> str:
    """Parse a day-first date such as 7-3-2025 or 07-03-2025. Other formats and invalid dates yield null."""
    day = f"substring_index({text}, '-', 1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    year = f"substring_index({text}, '-', -1)"
    return _parse_date(
        text, rf"\d\d?-\d\d?-{_YEAR_PATTERN}", f"concat_ws('-', {year}, {month}, {day})"
    )


def parse_year_first(text: str) -> str:
    """Parse a year-first date such as 2025-3-7 or 2025-03-07. Other formats and invalid dates yield null."""
    return _parse_date(text, rf"{_YEAR_PATTERN}-\d\d?-\d\d?", text)


def _parse_date(text: str, pattern: str, iso_text: str) -> str:
    """Validate the format with a regex, as the cast alone is too lenient. The cast rejects invalid calendar dates."""
    return rf"if({text} RLIKE r'\A{pattern}\z', try_cast({iso_text} AS date), NULL)"


def fiscal_month(date_expr: str, start_month: int) -> str:
    """Return the fiscal month number (1-12), where ``start_month`` is month 1."""
    return f"bigint(pmod(month({date_expr}) - {start_month}, 12) + 1)"


def fiscal_quarter(date_expr: str, start_month: int) -> str:
    return f"(pmod(month({date_expr}) - {start_month}, 12) div 3 + 1)"


def fiscal_year(date_expr: str, start_month: int) -> str:
    """Return the calendar year in which the date's fiscal year ends."""
    return f"bigint(year(add_months({date_expr}, {(13 - start_month) % 12})))"


def fiscal_quarter_start(date_expr: str, start_month: int) -> str:
    """Return the first day of the date's fiscal quarter."""
    return f"add_months(trunc({date_expr}, 'month'), -pmod(month({date_expr}) - {start_month}, 3))"


def fiscal_periods(date_expr: str, start_month: int) -> dict[str, str]:
    """Return the fiscal month, year and quarter expressions, keyed by column name."""
    return {
        "fiscal_month": fiscal_month(date_expr, start_month),
        "fiscal_year": fiscal_year(date_expr, start_month),
        "fiscal_quarter": fiscal_quarter(date_expr, start_month),
    }
