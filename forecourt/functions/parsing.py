"""Expressions that parse numbers and dates from text without raising on malformed input.

Arguments are column names. Digits are first parsed as a double, which avoids overflow errors and is
exact well beyond the range of the staging columns. This keeps out-of-range values distinguishable
from missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_INT = 2**31 - 1
MILLION = 10**6
MAX_MILLIONS = (2**63 - 1) // MILLION

# Price units: "tỷ" (also typed "ty") is a billion, and "triệu" (abbreviated to "tr") a million.
BILLION_UNIT = "[tT][yYỷỶ]"
MILLION_UNIT = "[tT][rR]"


def _extract_digits_sql(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]+', '')"


def _number_before_unit_sql(unit_pattern: str, text: str) -> str:
    return f"try_cast('0' || regexp_extract({text}, '(?<![0-9])([0-9]++) *+{unit_pattern}', 1) AS double)"


def parse_price_millions(text: str) -> Column:
    """Parse Vietnamese price text into millions of VND.

    ``1 Tỷ 250 Triệu`` is 1250. Only digits directly before a unit are used, so ``1.5 Tỷ`` is 5 billion.
    If the units yield no amount, non-blank text without digits returns 0 (price on request), text that
    contains the million unit returns its concatenated digits, and anything else returns null.
    """
    return expr(rf"""
        coalesce(
            nullif({_number_before_unit_sql(BILLION_UNIT, text)} * 1000 + {_number_before_unit_sql(MILLION_UNIT, text)}, 0),
            if(trim({text}) != '' AND {text} RLIKE r'{MILLION_UNIT}|\A[^0-9]*+\z',
               try_cast('0' || {_extract_digits_sql(text)} AS double),
               NULL))
    """)


def millions_to_vnd(millions: str) -> Column:
    """Convert a price in millions to VND as a bigint, or null if it exceeds :data:`MAX_MILLIONS`."""
    return expr(
        f"if({millions} <= {MAX_MILLIONS}, CAST({millions} AS bigint) * {MILLION}, NULL)"
    )


def joined_digits(text: str) -> Column:
    """Concatenate all digits into one number: ``50,000 Km`` is 50000. Return null if there are no digits."""
    return expr(f"try_cast(nullif({_extract_digits_sql(text)}, '') AS double)")


def positive_count(text: str) -> Column:
    """Parse a seat or door count: ``5 chỗ`` is 5. Return null for zero, overflow or text without digits."""
    return expr(f"nullif(try_cast('0' || {_extract_digits_sql(text)} AS int), 0)")


def plain_year(text: str) -> Column:
    """Parse a digits-only year. Return null for anything else, such as ``< 1990``."""
    return expr(
        rf"if({text} RLIKE r'\A *+[0-9]++ *+\z', try_cast({text} AS int), NULL)"
    )


def day_month_year(text: str) -> Column:
    """Parse a day/month/year date such as ``5/3/2024``. Return null for other formats and invalid dates."""
    date_pattern = r"(?s)\A(?: *+([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *+|.*+)\z"
    return expr(
        f"try_cast(regexp_replace({text}, r'{date_pattern}', '$3-$2-$1') AS date)"
    )


def abs_or_null(number: str) -> Column:
    """Return the absolute value, or null for 0, which is treated as unknown."""
    return expr(
        f"CASE WHEN {number} > 0 THEN {number} WHEN {number} < 0 THEN try_subtract(0, {number}) END"
    )
