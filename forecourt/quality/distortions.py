"""Measure two known inaccuracies in the loading rules: misparsed prices and conflicting model attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from forecourt.functions.parsing import BILLION_UNIT, MILLION, MILLION_UNIT
from forecourt.operators.star import cleanse
from forecourt.operators.validation import with_prices
from forecourt.schemas import MODEL

# Price formats that the loader misparses. Each maps to a regex that captures the integer and fractional
# parts of the amount, and a multiplier that converts it to VND. The match may be surrounded by non-digit text.
MISPARSED_PRICE_FORMATS = {
    "decimal_billions": (
        f"([0-9]{{1,3}})[.,]([0-9]{{1,3}}) *{BILLION_UNIT}",
        1000 * MILLION,
    ),
    "decimal_millions": (f"([0-9]{{1,6}})[.,]([0-9]{{1,2}}) *{MILLION_UNIT}", MILLION),
    "grouped_millions": (
        f"([0-9]{{1,3}})[.,]([0-9]{{3}}) *{MILLION_UNIT}",
        1000 * MILLION,
    ),
    "implied_millions": (
        f"([0-9]{{1,3}}) *{BILLION_UNIT} *([0-9]|[0-9]{{3}})",
        1000 * MILLION,
    ),
    "no_unit": ("([0-9]{1,3}(?:[.,]?[0-9]{3}){2,3})()(?! *(?i:usd|[$]))", 1),
}
# Matches the down payment prefix ("Pay <amount> up front, price ...") that precedes the actual price.
DOWN_PAYMENT_PATTERN = r"(?iu)\Atr[aả] tr[uư][oơớ]c .* gi[aá]:?"
# Attributes that can differ between cars with the same title and year.
CAR_ATTRIBUTES = (
    "type_year",
    "engine",
    "exterior_color",
    "interior_color",
    "seats",
    "doors",
)


def find_misparsed_prices(raw_df: DataFrame) -> DataFrame:
    """Return the price strings whose parsed value differs from the intended price, such as ``1.5 Tỷ``.

    This covers every string with digits that the loader ignores, unless the parsed value is still correct.
    For ambiguous strings such as ``1 Tỷ 87``, ``spelling`` is ``unused_digits`` and ``meant_price``
    is null. Sightings are grouped by price string first, so each distinct string is parsed once.
    """

    def build_when_clause(format_name: str, pattern: str, multiplier: int) -> str:
        anchored_pattern = rf"r'\A[^0-9]*+{pattern}[^0-9]*+\z'"
        integer_part, fractional_part = (
            f"regexp_extract(stated, {anchored_pattern}, {group})" for group in (1, 2)
        )
        amount_sql = f"try_cast(translate({integer_part}, '.,', '') || '.' || {fractional_part} AS decimal(15,3))"
        fields_sql = f"'{format_name}' AS spelling, CAST({amount_sql} * {multiplier} AS bigint) AS meant_price"
        return f"WHEN stated RLIKE {anchored_pattern} THEN struct({fields_sql})"

    def has_unused_digits(text_col: str, price_col: str) -> str:
        """Return a SQL predicate for price strings with digits that the loader ignores.

        The loader parses one number per unit. Without a unit, it uses either all ASCII digits or none.
        """
        unit_matches = (
            f"CAST({text_col} RLIKE '[0-9] *{unit}' AS int)"
            for unit in (BILLION_UNIT, MILLION_UNIT)
        )
        used_count_sql = (
            f"greatest({' + '.join(unit_matches)}, CAST({price_col} > 0 AS int))"
        )
        return rf"regexp_count({text_col}, r'[0-9]+|\p{{Nd}}') > {used_count_sql}"

    normalized_sql = r"translate(price_raw, '０１２３４５６７８９', '0123456789')"
    normalized_sql = rf"regexp_replace(regexp_replace({normalized_sql}, r'(?U)\s', ' '), r'\p{{Mn}}', '')"
    when_clauses = " ".join(
        build_when_clause(format_name, *rule)
        for format_name, rule in MISPARSED_PRICE_FORMATS.items()
    )
    fallback_clauses = f"""
        WHEN {has_unused_digits("stated", "price_vnd")} THEN struct('unused_digits' AS spelling, NULL AS meant_price)
        ELSE struct(if(stated = plain, 'unusual_characters', 'down_payment') AS spelling, price_vnd AS meant_price)
    """
    candidates_df = (
        with_prices(raw_df.groupBy("price_raw").agg(expr("count(*) AS sightings")))
        .filter(
            expr(has_unused_digits("price_raw", "price_vnd"))
            | col("price_raw").rlike(DOWN_PAYMENT_PATTERN)
        )
        .selectExpr(
            "price_raw",
            "sightings",
            "price_vnd AS loaded_price",
            f"{normalized_sql} AS plain",
        )
        .withColumn("stated", regexp_replace("plain", DOWN_PAYMENT_PATTERN, ""))
    )
    return (
        with_prices(candidates_df, "stated")
        .withColumn("reading", expr(f"CASE {when_clauses} {fallback_clauses} END"))
        .selectExpr(
            "price_raw",
            "reading.spelling",
            "sightings",
            "loaded_price",
            "reading.meant_price",
        )
        .filter("(loaded_price = meant_price) IS NOT TRUE")
    )


def find_model_conflicts(staging_df: DataFrame) -> DataFrame:
    """Return the attributes with conflicting values across the ads of a model dimension member.

    A member takes all attributes from its latest ad, so reports misdescribe any ads that differ. Each row has the
    ``member_value``, the most frequent non-null value as ``commonest_value``, and the count of ads that state a value
    other than the member's.
    """
    attribute_columns = [
        expr(f"nullif(CAST({name} AS string), '') AS {name}") for name in CAR_ATTRIBUTES
    ]
    non_null_count_sql = "if(value IS NULL, 0, ads)"
    return (
        cleanse(staging_df)
        .select("id", MODEL.key, *attribute_columns)
        .unpivot(["id", MODEL.key], list(CAR_ATTRIBUTES), "attribute", "value")
        .groupBy(MODEL.key, "attribute", "value")
        .agg(expr("count(*) AS ads"), expr("max(id) AS last_id"))
        .groupBy(MODEL.key, "attribute")
        .agg(
            expr("max_by(value, last_id) AS member_value"),
            expr(f"min(struct(-{non_null_count_sql}, value)).value AS commonest_value"),
            expr("sum(ads) AS ads"),
            expr(
                f"sum({non_null_count_sql}) - max_by({non_null_count_sql}, last_id) AS misdescribed_ads"
            ),
        )
        .filter("misdescribed_ads > 0")
    )
