"""Logistic regression on a few numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def fit_probability_column(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, num_rows: int
) -> Column:
    """Fit a logistic regression for the boolean ``label_col`` on ``train_df``, which has ``num_rows`` rows.

    Returns the predicted probability as a column expression, so scoring needs no feature vectors.
    """
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    regression = LogisticRegression(regParam=10 / num_rows, maxIter=25, tol=1e-4)
    model = regression.fit(
        assembled_df.withColumn("label", col(label_col).cast("double"))
    )
    weighted_sum_sql = " + ".join(
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {weighted_sum_sql})))")
