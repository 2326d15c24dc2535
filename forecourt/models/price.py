"""Fair asking price model: ridge regression of log price on hashed ad features."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import log

from forecourt.models.features import signed_log_sql, with_car_features
from forecourt.models.holdout import report_scores, assign_split
from forecourt.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

PREDICTED_PRICES = Table(
    "predicted_prices",
    "id bigint, role string, price_vnd bigint, predicted_price double",
)

# Size of the hashed feature vector, independent of the number of ads.
NUM_HASH_FEATURES = 2**17

_MODEL_NOTE = "price_model"
_CATEGORICAL_FEATURES = {
    "make": "make",
    "family": "family",
    "title": "title",
    "make_and_age": f"make || ' ' || floor(5 * {signed_log_sql('age', 10)})",
    "place": "place",
    "condition": "condition",
    "origin": "origin",
    "body_style": "body_style",
    "fuel": "substring_index(engine, ' ', 1)",
    "seats": "seats",
}
# Thermometer-encoded (one term per integer threshold reached), so effects can be nonlinear but change gradually.
_NUMERIC_FEATURES = {
    "age": f"15 * {signed_log_sql('age', 10)}",
    "km": f"8 * {signed_log_sql('km', 100_000)}",
    "litres": "3 * litres",
}
# Ridge penalty, expressed as the number of supporting ads at which a feature's weight is shrunk by half.
_PRIOR_ADS = 2.0


def predict(model: PipelineModel | None, ads: DataFrame) -> DataFrame:
    """Add ``predicted_price`` in VND to rows with the staging schema. It is null if ``model`` is None."""
    return _with_predicted_price(model, _build_features(ads, *ads.columns)).drop(
        "terms"
    )


def load_model(store: TableStore) -> PipelineModel | None:
    """Load the model last saved by :func:`price_ads`, to score new ads without retraining."""
    model_dir = store.note(_MODEL_NOTE)
    return PipelineModel.load(f"{store.root}/{model_dir}") if model_dir else None


def price_ads(
    store: TableStore, staging: DataFrame, hash_slots: int = NUM_HASH_FEATURES
) -> dict:
    """Train and save the model, and publish a predicted price for every ad.

    Returns the median absolute log error on the test set, for both the model and a median-training-price baseline.
    """
    split_df = staging.withColumn("role", assign_split("price_vnd > 0", "unpriced"))
    features_df = materialize(_build_features(split_df, "id", "role", "price_vnd"))
    model = _train(features_df.filter("role = 'train'"), hash_slots)
    with store.atomic():
        if model is not None:
            model_dir = f"{_MODEL_NOTE}/{uuid4().hex}"
            model.save(f"{store.root}/{model_dir}")
            store.set_note(_MODEL_NOTE, model_dir)
        store.replace(PREDICTED_PRICES, _with_predicted_price(model, features_df))
        predictions = store.read(PREDICTED_PRICES)
        baseline = (
            predictions.filter("role = 'train'")
            .selectExpr("approx_percentile(price_vnd, 0.5)")
            .scalar()
        )
        scores = (
            predictions.filter("role = 'test'")
            .withColumn("baseline", baseline)
            .selectExpr(
                "count(*) AS ads",
                "approx_percentile(abs(ln(predicted_price / price_vnd)), 0.5) AS error",
                "approx_percentile(abs(ln(baseline / price_vnd)), 0.5) AS baseline_error",
            )
        )
        return report_scores(store, "price", scores)


def _build_features(ads: DataFrame, *keep_cols: str) -> DataFrame:
    categorical_sql = ", ".join(
        f"'{name}=' || {expr}" for name, expr in _CATEGORICAL_FEATURES.items()
    )
    numeric_sql = ", ".join(
        f"coalesce(transform(sequence(0, floor({expr})), step -> '{name}>' || step), array())"
        for name, expr in _NUMERIC_FEATURES.items()
    )
    return with_car_features(ads).selectExpr(
        *keep_cols,
        f"concat(terms, array_compact(array({categorical_sql})), {numeric_sql}) AS terms",
    )


def _train(train_df: DataFrame, hash_slots: int) -> PipelineModel | None:
    num_rows = train_df.count()
    if not num_rows:
        return None
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=hash_slots)
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=_PRIOR_ADS / num_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumn("label", log("price_vnd"))
    )


def _with_predicted_price(
    model: PipelineModel | None, features_df: DataFrame
) -> DataFrame:
    if model is None:
        return features_df.selectExpr("*", "CAST(NULL AS double) AS predicted_price")
    price_sql = "exp(least(greatest(prediction, 0), ln(9.2E18))) AS predicted_price"
    return model.transform(features_df).selectExpr(*features_df.columns, price_sql)
