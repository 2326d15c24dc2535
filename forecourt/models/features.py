"""Feature engineering: car attributes extracted from ad descriptions for use by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.functions.parsing import positive_count
from forecourt.functions.text import fold, fold_sql


def signed_log_sql(value: str, scale: float) -> str:
    """Return SQL for a signed log transform: about ``value / scale`` near zero, and logarithmic beyond ``scale``."""
    return f"(signum({value}) * log1p(abs(CAST({value} AS double)) / {scale}D))"


def with_title_terms(ads: DataFrame) -> DataFrame:
    """Add the full case- and accent-folded ``title``, and its ``terms``: distinct words prefixed with the car's family.

    The prefix is needed because a word's meaning varies between cars. ``make`` (the first word) and ``family``
    (the first two words) are fallback features for titles not seen in training.
    """
    title_sql = fold_sql(
        r"trim(regexp_replace(coalesce(model_name, ''), r'(?U)\s+', ' '))"
    )
    return (
        ads.selectExpr("*", f"{title_sql} AS title")
        .selectExpr(
            "*",
            "substring_index(title, ' ', 1) AS make",
            "substring_index(title, ' ', 2) AS family",
        )
        .selectExpr(
            "*",
            "transform(array_distinct(split(title, ' ')), word -> family || ': ' || word) AS terms",
        )
    )


def with_car_features(ads: DataFrame) -> DataFrame:
    """Add the :func:`with_title_terms` columns, plus ``age``, ``litres``, ``seats``, ``doors`` and ``place``.

    The year and engine size are also parsed from the listing card, which is available even if the detail fetch fails.
    """
    year_sql = (
        r"regexp_substr(concat_ws(' ', year_raw, type_year), r'\b(?:19|20)[0-9]{2}\b')"
    )
    litres_sql = r"regexp_substr(concat_ws(' ', model_name, engine), r'\b[0-9]\.[0-9]')"
    return (
        with_title_terms(ads)
        .selectExpr(
            "*",
            f"year(coalesce(posted_date, batch_date)) - CAST({year_sql} AS int) AS age",
            f"CAST({litres_sql} AS double) AS litres",
        )
        .withColumns(
            {
                "seats": positive_count("seats_raw"),
                "doors": positive_count("doors_raw"),
                "place": fold("location"),
            }
        )
    )
