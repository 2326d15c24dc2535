"""Impute missing body styles with a decision list (Yarowsky, 1994).

Each feature of an ad, such as a title word or its seat and door counts, predicts the most frequent style
among training ads with that feature, and the highest-confidence rule wins. The model is a table of
rules, so neither the set of titles nor the set of styles has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.features import with_car_features
from forecourt.models.holdout import report_scores, assign_split
from forecourt.operators.joins import lookup_join
from forecourt.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

STYLE_RULES = Table(
    "body_style_rules", "clue string, value string, style string, confidence double"
)
PREDICTED_STYLES = Table(
    "predicted_styles", "id bigint, role string, label string, predicted_style string"
)

_FEATURE_EXPRESSIONS = {
    "title": "nullif(title, '')",
    "family": "nullif(family, '')",
    "cabin": "seats || '/' || doors",
    "make_and_cabin": "make || ' ' || seats || '/' || doors",
    "cabin_and_price": "seats || '/' || doors || ' ' || round(2 * ln(price_vnd) + age / 5)",
    # Default rule: matches every ad, so predictions fall back to the most frequent style.
    "always": "''",
}
# Pseudo-count added to the denominator so a feature seen only once cannot outrank a well-supported one.
_CONFIDENCE_SMOOTHING = 0.5


def with_style_features(ads: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``keep_columns`` and the ``clues`` feature array from rows with the staging schema."""
    fixed_features_sql = ", ".join(
        f"struct('{name}' AS clue, {expr} AS value)"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    word_features_sql = "transform(terms, term -> struct('word' AS clue, if(title = '', NULL, term) AS value))"
    return with_car_features(ads).selectExpr(
        *keep_columns,
        f"concat(array({fixed_features_sql}), {word_features_sql}) AS clues",
    )


def _explode_features(ads: DataFrame, *keep_columns: str) -> DataFrame:
    return ads.selectExpr(*keep_columns, "inline(clues)").filter("value IS NOT NULL")


def learn_rules(ads: DataFrame) -> DataFrame:
    """Learn each feature's most frequent ``label`` and its confidence from :func:`with_style_features` output."""
    return (
        _explode_features(ads, "label")
        .groupBy("clue", "value", "label")
        .count()
        .groupBy("clue", "value")
        .agg(
            F.expr("min(struct(-count, label)).label AS style"),
            F.expr(
                f"max(count) / (sum(count) + {_CONFIDENCE_SMOOTHING}D) AS confidence"
            ),
        )
    )


def predict(rules: DataFrame, ads: DataFrame, *keep_columns: str) -> DataFrame:
    """Apply ``rules`` to the output of :func:`with_style_features`.

    Returns ``id``, ``keep_columns`` and ``predicted_style``, which is null if there are no rules.
    """
    candidates_df = lookup_join(
        _explode_features(ads, "id", *keep_columns), rules, ["clue", "value"]
    )
    return candidates_df.groupBy("id", *keep_columns).agg(
        F.expr("max(struct(confidence, style)).style AS predicted_style")
    )


def impute_styles(store: TableStore, staging: DataFrame) -> dict:
    """Train and publish the rules, along with a predicted style for every ad.

    Returns the error rate on the test set, together with that of a majority-class baseline.
    """
    labelled_df = staging.withColumn("label", F.expr("lower(trim(body_style))"))
    ads = materialize(
        with_style_features(
            labelled_df.withColumn("role", assign_split("label != ''", "missing")),
            "id",
            "role",
            "label",
        )
    )
    with store.atomic():
        store.replace(STYLE_RULES, learn_rules(ads.filter("role = 'train'")))
        rules = store.read(STYLE_RULES)
        store.replace(PREDICTED_STYLES, predict(rules, ads, "role", "label"))
        scores_df = (
            store.read(PREDICTED_STYLES)
            .filter("role = 'test'")
            .withColumn(
                "commonest", rules.filter("clue = 'always'").select("style").scalar()
            )
            .selectExpr(
                "count(*) AS ads",
                "avg(CAST(predicted_style != label AS int)) AS error",
                "avg(CAST(commonest != label AS int)) AS baseline_error",
            )
        )
        return report_scores(store, "body_style", scores_df)
