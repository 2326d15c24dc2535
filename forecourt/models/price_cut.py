"""Price cut probability model: logistic regression using only each ad's first snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from forecourt.models.features import signed_log_sql, with_title_terms
from forecourt.models.holdout import report_scores, assign_split
from forecourt.models.probability import fit_probability_column
from forecourt.operators.joins import lookup_join, lookup_join_all
from forecourt.operators.ordering import with_running_aggregate
from forecourt.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

CUT_PROBABILITIES = Table(
    "cut_probabilities",
    "link string, role string, was_cut boolean, cut_probability double",
)

# The reference is the leave-one-out mean log price for the same title and year,
# smoothed by counting the family mean as one extra observation.
_FAMILY_LOG_PRICE_SQL = "try_divide(family_logs - ln(price_vnd), family_ads - 1)"
_PRICE_PREMIUM_SQL = f"ln(price_vnd) - (title_logs - ln(price_vnd) + {_FAMILY_LOG_PRICE_SQL}) / title_ads"
_FEATURES = {
    # Older ads have had more runs in which a price cut could be observed.
    "exposure": "ln(1 + later_runs)",
    # Price premium over comparable ads, shrunk towards zero when there are few of them.
    "premium": f"{signed_log_sql(_PRICE_PREMIUM_SQL, 0.03)} * (family_ads - 1) / family_ads",
    "price": "ln(price_vnd)",
    "views": "ln(1D + greatest(views, 0))",
    "days_posted": "ln(1D + greatest(datediff(loaded_at, posted_date), 0))",
    "is_used": "if(km > 0, 1D, 0D)",
    "car_age": signed_log_sql("year(loaded_at) - CAST(model_year AS double)", 10),
    "seller_stock": "ln(coalesce(stock, 1))",
}


def get_first_snapshots(fact: DataFrame, dim_model: DataFrame) -> DataFrame:
    """Return each link's first priced row with its model attributes, split (``role``) and ``was_cut`` label."""
    snapshot_sql = "struct(run_id, fact_id, price_vnd, km, views, posted_date, loaded_at, model_sk, seller_sk)"
    snapshots = (
        fact.filter("price_vnd > 0")
        .groupBy("link")
        .agg(
            F.expr(f"min({snapshot_sql}) AS first"), F.expr("min(price_vnd) AS lowest")
        )
        .selectExpr("link", "first.*", "lowest < first.price_vnd AS was_cut")
        .withColumn(
            "is_new", col("run_id") == fact.selectExpr("max(run_id)").first()[0]
        )
        .withColumn("role", assign_split("NOT is_new", "new"))
    )
    return lookup_join(
        snapshots,
        with_title_terms(dim_model).select("model_sk", "model_year", "title", "family"),
        ["model_sk"],
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    def build_peer_lookup(level: str) -> tuple[DataFrame, list[str]]:
        agg_exprs = F.expr(f"count(*) AS {level}_ads"), F.expr(
            f"sum(ln(price_vnd)) AS {level}_logs"
        )
        return snapshots.groupBy(level, "model_year").agg(*agg_exprs), [
            level,
            "model_year",
        ]

    seller_counts = snapshots.groupBy("seller_sk").agg(F.expr("count(*) AS stock"))
    runs = (
        snapshots.select("run_id")
        .distinct()
        .selectExpr("*", "rank() OVER (ORDER BY run_id DESC) - 1 AS later_runs")
    )
    enriched_df = lookup_join_all(
        snapshots,
        [
            build_peer_lookup("title"),
            build_peer_lookup("family"),
            (seller_counts, ["seller_sk"]),
        ],
    )
    enriched_df = enriched_df.join(broadcast(runs), "run_id")
    feature_exprs = (
        f"coalesce({expr}, 0D) AS {name}" for name, expr in _FEATURES.items()
    )
    return enriched_df.selectExpr("link", "role", "was_cut", *feature_exprs)


def compute_roc_auc(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the number of ``links`` and the exact ``auc``, which is null unless both classes occur."""
    counts_by_score = scored_df.groupBy(score_col).agg(
        F.expr(f"CAST(count_if({label_col}) AS double) AS hits"),
        F.expr(f"CAST(count_if(NOT {label_col}) AS double) AS misses"),
    )
    cumulative_df = with_running_aggregate(
        counts_by_score.withColumn("curve", lit(0)),
        ["curve"],
        [score_col],
        F.sum,
        col("misses"),
        "below",
    )
    return cumulative_df.selectExpr(
        "CAST(coalesce(sum(hits + misses), 0) AS bigint) AS links",
        "try_divide(sum(hits * (coalesce(below, 0) + misses / 2)), sum(hits) * sum(misses)) AS auc",
    )


def predict_cuts(store: TableStore, fact: DataFrame, dim_model: DataFrame) -> dict:
    """Publish each link's price cut probability, and return the ROC AUC on the test set."""
    snapshots = materialize(get_first_snapshots(fact, dim_model))
    num_cuts, num_train = (
        snapshots.filter("role = 'train'")
        .selectExpr("count_if(was_cut)", "count(*)")
        .first()
    )
    if 0 < num_cuts < num_train:
        features_df = materialize(_with_features(snapshots))
        probability = fit_probability_column(
            features_df.filter("role = 'train'"), list(_FEATURES), "was_cut", num_train
        )
        scored_df = features_df.withColumn("cut_probability", probability)
    else:
        scored_df = snapshots.withColumn(
            "cut_probability", lit((num_cuts + 1) / (num_train + 2))
        )
    with store.atomic():
        store.replace(CUT_PROBABILITIES, scored_df)
        test_df = store.read(CUT_PROBABILITIES).filter("role = 'test'")
        return report_scores(
            store, "price_cut", compute_roc_auc(test_df, "cut_probability", "was_cut")
        )
