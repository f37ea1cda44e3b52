"""Compare row-level SQL expressions with plain Python results. Malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from walletlens.functions import dates, numbers, sql, text
from walletlens.session import create_small_dataframe


def evaluate(spark, expr: str, values: list, data_type: str = "string") -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(values), f"x {data_type}")
        .selectExpr(expr)
        .collect()
    ]


def test_date_parsers_accept_only_valid_dates_in_supported_years(spark):
    def date_or_none(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day) if 1678 <= year <= 2261 else None
        except ValueError:
            return None

    parts = [
        (y, m, d)
        for y in (1, 1677, 1678, 1900, 2000, 2024, 2261, 2262)
        for m in range(14)
        for d in range(33)
    ]
    parts += [(year, 1, 1) for year in range(10_000)]
    expected = [date_or_none(*part) for part in parts]
    for width in ("", "02"):
        day_first = [f"{d:{width}}-{m:{width}}-{y:04}" for y, m, d in parts]
        year_first = [f"{y:04}-{m:{width}}-{d:{width}}" for y, m, d in parts]
        assert evaluate(spark, dates.parse_day_first("x"), day_first) == expected
        assert evaluate(spark, dates.parse_year_first("x"), year_first) == expected


@pytest.mark.parametrize(
    ("parse", "good"),
    [(dates.parse_day_first, "3-4-2024"), (dates.parse_year_first, "2024-4-3")],
)
def test_date_parsers_reject_padded_and_malformed_strings(spark, parse, good):
    padded = [
        f" {good}",
        f"{good} ",
        f"{good}\n",
        f"+{good}",
        f"-{good}",
        f"{good}T",
        f"{good}-1",
        f"{good} 10:00",
    ]
    replacements = {
        "-": ["/", "--"],
        "-4-": ["-"],
        "2024": ["24", "02024", " 2024", "+2024"],
        "3": ["003", "٣", "3 ", "3T", ""],
    }
    malformed = [
        good.replace(part, variant)
        for part, variants in replacements.items()
        for variant in variants
    ]
    assert set(evaluate(spark, parse("x"), [None, "", *padded, *malformed])) == {None}


@pytest.mark.parametrize("start_month", [1, 2, 8, 12])
def test_fiscal_periods_are_relative_to_start_month(spark, start_month):
    days = [
        date(2024 + (start_month + i - 1) // 12, (start_month + i - 1) % 12 + 1, 28)
        for i in range(12)
    ]
    period_exprs = [
        *dates.fiscal_periods("x", start_month).values(),
        dates.fiscal_quarter_start("x", start_month),
    ]
    assert evaluate(spark, f"struct({', '.join(period_exprs)})", days, "date") == [
        (i + 1, days[-1].year, i // 3 + 1, days[i - i % 3].replace(day=1))
        for i in range(12)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["${env:HOME}", "\\'", "\\u0041", "%_\\%", "--", "/*", "''"]),
        max_size=20,
    )
)
def test_strings_round_trip_as_sql_literals(spark, values):
    assert spark.range(1).selectExpr(sql.text_array(values)).first()[0] == values


def test_slugs_match_between_python_and_spark(spark):
    labels = ["Cash & UPI", " Debit (card)", "XYZ-wallet", "Café__Crème", "??"]
    expected = ["cash_upi", "debit_card", "xyz_wallet", "caf_cr_me", ""]
    assert (
        evaluate(spark, text.slugify_column("x"), labels)
        == list(map(text.slug, labels))
        == expected
    )


def test_parse_long_truncates_toward_zero_within_int64_range(spark):
    cases = {
        "2.9": 2,
        "\u00a0-2.9\t": -2,
        "+7.": 7,
        "1E3": 1000,
        "-12.5e-1": -1,
        "0.99999999999999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e400",
                "1e99999999999",
                "inf",
                "NaN",
                "0x10",
                "1 2",
                "1d",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, text.parse_long("x"), list(cases)) == list(cases.values())


@pytest.mark.parametrize("rows", [1, 2, 7, 11, 21, 101, 1234])
def test_decile_of_rank_matches_exact_arithmetic(spark, rows):
    ranks = list(range(1, rows + 1))
    expected = [
        max(1, math.ceil(Fraction(10 * (rank - 1), max(rows - 1, 1)))) for rank in ranks
    ]
    assert (
        evaluate(spark, numbers.decile_of_rank("x", rows), ranks, "bigint") == expected
    )
