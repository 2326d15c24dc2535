"""Market segments: k-means over standardised price, model year and mileage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from forecourt.functions.parsing import plain_year
from forecourt.schemas import Table
from forecourt.sources.tables import TableStore

SEGMENTS = Table("market_segments", "id bigint, segment int")
SEGMENT_CENTRES = Table(
    "segment_centres",
    "segment int, ads bigint, price_vnd double, model_year double, km double",
)

_CLUSTERING_FEATURES = ("ln(price_vnd)", "model_year", "ln(km + 1D)")


def assign_segments(
    staging: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return ads with a valid price, year and mileage, each with its ``segment``. Segment 1 is the cheapest."""
    ads = staging.select(
        "id", "price_vnd", "km", plain_year("year_raw").alias("model_year")
    ).filter("price_vnd > 0 AND km >= 0 AND model_year BETWEEN 1950 AND 2030")
    stat_exprs = (
        f"array(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
        for feature in _CLUSTERING_FEATURES
    )
    feature_stats = ads.selectExpr(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return ads.withColumn("segment", lit(1))

    z_score_exprs = (
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_CLUSTERING_FEATURES, feature_stats)
    )
    features_df = ads.withColumn(
        "features", array_to_vector(array(*map(expr, z_score_exprs)))
    )
    # The block solver, which Spark would pick, fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.02, solver="row").fit(
        features_df
    )
    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return model.transform(features_df).select(*ads.columns, segment.alias("segment"))


def segment_market(
    store: TableStore, staging: DataFrame, num_segments: int = 8
) -> dict[str, int]:
    """Publish each ad's segment, and each segment's size and centroid in VND, years and km."""
    assignments = assign_segments(staging, num_segments)
    centroids = assignments.groupBy("segment").agg(
        expr("count(*) AS ads"),
        expr("exp(avg(ln(price_vnd))) AS price_vnd"),
        expr("avg(model_year) AS model_year"),
        expr("expm1(avg(log1p(km))) AS km"),
    )
    return store.replace_all({SEGMENTS: assignments, SEGMENT_CENTRES: centroids})
