"""Column expressions for ad text. Arguments are column names or any string-typed SQL expression."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, md5, when

# Missing-value markers written by pandas and spreadsheet exports.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)


def blank_sql(text: str) -> str:
    """Return the SQL expression for :func:`blank`, for use in select lists and lambdas."""
    return f"if({text} NOT IN ({_NULL_TOKENS_SQL}), {text}, '')"


def blank(text: str) -> Column:
    """Replace null and the missing-value tokens with ``''``, leaving other values unchanged."""
    return expr(blank_sql(text))


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the translation table from uppercase or accented characters to their lowercase base characters."""
    char_map = {}
    for char in map(chr, range(0x10000)):
        decomposed = unicodedata.normalize("NFD", char.lower())
        if decomposed != char and (char.lower() != char or len(decomposed) > 1):
            base_chars = [c for c in decomposed if unicodedata.category(c) != "Mn"]
            if len(base_chars) == 1:
                char_map[char] = base_chars[0]
    return "".join(char_map), "".join(char_map.values())


def fold_sql(text: str) -> str:
    """Return the SQL expression for :func:`fold`, for use in select lists and lambdas."""
    source_chars, target_chars = _build_folding_table()
    folded = rf"regexp_replace(translate({text}, '{source_chars}', '{target_chars}'), r'\p{{Mn}}+', '')"
    return rf"rtrim(if({text} RLIKE r'\A[\p{{ASCII}}&&[^A-Z]]*+\z', {text}, {folded}))"


def fold(text: str) -> Column:
    """Return a comparison key that ignores case, trailing spaces and accents (precomposed or combining).

    Spark's accent-insensitive collations are not used because ``đ`` is a separate letter in
    Vietnamese and must remain distinct from ``d``.
    """
    return expr(fold_sql(text))


def build_natural_key(*parts: str) -> Column:
    """Build a dimension member's natural key by joining its parts with ``_``, treating null as ``''``."""
    return expr(" || '_' || ".join(f"coalesce({part}, '')" for part in parts))


def business_key(*parts: str) -> Column:
    """Return the hex MD5 of :func:`build_natural_key`. The hash is sensitive to case, whitespace and Unicode form."""
    return md5(build_natural_key(*parts))


def resolve_url(href: str, base_url: str) -> Column:
    """Resolve an href against ``base_url``, leaving absolute URLs and ``''`` unchanged."""
    path = expr(f"if(startswith({href}, '/'), {href}, '/' || {href})")
    is_empty_or_absolute = expr(f"{href} = '' OR {href} RLIKE '^https?://'")
    return when(is_empty_or_absolute, expr(href)).otherwise(concat(lit(base_url), path))


def format_type_year(car_type: str, year: str) -> Column:
    """Format type and year as ``Xe cũ - 2020``, omitting the hyphen if either is empty."""
    return expr(f"btrim({car_type} || ' - ' || {year}, ' -')")


def phone_numbers(contact: str) -> Column:
    """Extract the distinct phone numbers from contact text as digit-only strings.

    A phone number has exactly ten digits, starts with 0, and may have one space, dot or hyphen
    between any two digits.
    """
    candidates = (
        f"regexp_extract_all(coalesce({contact}, ''), '[0-9](?:[ .-]?[0-9])*+', 0)"
    )
    digit_strings = f"transform({candidates}, stretch -> translate(stretch, ' .-', ''))"
    return expr(
        f"array_distinct(filter({digit_strings}, number -> length(number) = 10 AND startswith(number, '0')))"
    )
