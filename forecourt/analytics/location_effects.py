"""Estimate each location's price premium, controlling for car model.

Log price is modelled as a car model fixed effect plus a location effect, with a unit ridge penalty
on the location effects. Given the location effects, each fixed effect is just a mean and can be
eliminated. That leaves one equation per location, regardless of the number of models:

    (listings + 1) * effect - overlap @ effect = excess

``overlap`` measures the extent to which two locations sell the same models, and ``excess`` is the sum
of a location's log-price deviations from the model means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forecourt.operators.joins import lookup_join
from forecourt.operators.marts import with_location
from forecourt.operators.numbering import with_row_number
from forecourt.sources.scratch import materialize

# Maximum number of locations for the direct solver, which caps its matrix at 8 MB.
MAX_DIRECT_LOCATIONS = 1000
_TOLERANCE = 1e-11


def estimate_location_effects(
    snapshot: DataFrame, dim_location: DataFrame, max_direct: int = MAX_DIRECT_LOCATIONS
) -> DataFrame:
    """Return each location's listing count and price multiplier, controlling for car model."""
    ads = snapshot.where("price_vnd > 0 AND model_sk IS NOT NULL").select(
        "model_sk", "location_sk", "price_vnd"
    )
    cells = materialize(
        with_location(ads, dim_location)
        .groupBy("model_sk", "location_group")
        .agg(
            expr("min(location) AS location"),
            expr("count(*) AS ads"),
            expr("sum(ln(price_vnd)) AS logs"),
        )
    )
    model_means = cells.groupBy("model_sk").agg(
        expr("sum(logs) / sum(ads) AS model_mean")
    )
    locations = materialize(
        cells.join(model_means, "model_sk")
        .groupBy("location_group")
        .agg(
            expr("min(location) AS location"),
            expr("sum(ads) AS listings"),
            expr("sum(logs - ads * model_mean) AS excess"),
        )
    )
    solve = _solve_directly if locations.count() <= max_direct else _solve_iteratively
    return solve(cells, locations).selectExpr(
        "location", "listings", "exp(effect) AS price_factor"
    )


def _solve_directly(cells: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the overlap matrix in one pass from per-partition partial sums, then solve the system on the driver."""
    indexed = with_row_number(locations, ["location_group"], "index")
    locations_pdf = (
        indexed.select("index", "listings", "excess").toPandas().sort_values("index")
    )
    num_locations = len(locations_pdf)

    def compute_partial_overlap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap = np.zeros((num_locations, num_locations))
        for batch in batches:
            sparse_counts = batch["stock"]
            entries = sparse_counts.flatten()
            ad_counts = np.zeros((len(sparse_counts), num_locations))
            ad_counts[
                sparse_counts.value_parent_indices().to_numpy(),
                entries.field("index").to_numpy() - 1,
            ] = entries.field("ads")
            overlap += ad_counts.T @ (ad_counts / ad_counts.sum(axis=1, keepdims=True))
        nonzero_indices = np.flatnonzero(overlap)
        yield pa.record_batch(
            {"entry": nonzero_indices, "overlap": overlap.ravel()[nonzero_indices]}
        )

    overlap_sums = (
        cells.join(
            broadcast(indexed.select("location_group", "index")), "location_group"
        )
        .groupBy("model_sk")
        .agg(expr("collect_list(struct(index, ads)) AS stock"))
        .mapInArrow(compute_partial_overlap, "entry bigint, overlap double")
        .groupBy("entry")
        .agg(expr("sum(overlap) AS overlap"))
        .toArrow()
    )
    matrix = np.diag(locations_pdf["listings"].to_numpy(float) + 1)
    matrix.ravel()[overlap_sums["entry"].to_numpy()] -= overlap_sums[
        "overlap"
    ].to_numpy()
    effects = np.linalg.solve(matrix, locations_pdf["excess"].to_numpy(float)).tolist()
    effect_literals = ", ".join(f"{effect!r}D" for effect in effects)
    return indexed.selectExpr(
        "*",
        f"get(CAST(array({effect_literals}) AS array<double>), CAST(index AS int) - 1) AS effect",
    )


def _solve_iteratively(cells: DataFrame, locations: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradients, storing each vector as a column of ``locations``."""
    scaled_residual = "residual / (listings + 1)"
    state = locations.selectExpr(
        "*",
        "0D AS effect",
        "excess AS residual",
        "excess / (listings + 1) AS direction",
    )
    error = _sum_expression(state, f"residual * {scaled_residual}")
    while error > _TOLERANCE**2:
        cell_directions = lookup_join(
            cells, state.select("location_group", "direction"), ["location_group"]
        )
        model_shifts = cell_directions.groupBy("model_sk").agg(
            expr("sum(ads * direction) / sum(ads) AS shift")
        )
        overlap_product = (
            cells.join(model_shifts, "model_sk")
            .groupBy("location_group")
            .agg(expr("sum(ads * shift) AS pull"))
        )
        matvec_sql = "(listings + 1) * direction - pull AS image"
        state = materialize(
            state.join(overlap_product, "location_group").selectExpr(
                *state.columns, matvec_sql
            )
        )

        step_size = error / _sum_expression(state, "direction * image")
        state = state.withColumns(
            {
                "effect": expr(f"effect + {step_size!r}D * direction"),
                "residual": expr(f"residual - {step_size!r}D * image"),
            }
        )
        previous_error = error
        error = _sum_expression(state, f"residual * {scaled_residual}")
        state = state.withColumn(
            "direction",
            expr(f"{scaled_residual} + {error / previous_error!r}D * direction"),
        ).drop("image")
    return state


def _sum_expression(df: DataFrame, expression: str) -> float:
    return df.selectExpr(f"sum({expression})").first()[0]
