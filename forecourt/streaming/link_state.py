"""Track the first or latest sighting of each link across micro-batches.

Running totals must retract a sighting when another one supersedes it. A streaming aggregation emits only
the new value, and a Python stateful function would cost one call per link and send all rows of a pinned ad
to a single task. The state is therefore a narrow table, and one aggregation yields both the old and new values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from forecourt.operators.ordering import LINK_KEY, with_link_hash
from forecourt.schemas import Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

LINK_BUCKETS = "spark.forecourt.linkBuckets"
DEFAULT_LINK_BUCKETS = 16


def get_bucket_count(store: TableStore) -> int:
    """Return the number of hash buckets for links. The setting is read on first use and then fixed for the store."""
    if store.note(LINK_BUCKETS) is None:
        store.set_note(
            LINK_BUCKETS,
            int(store.spark.conf.get(LINK_BUCKETS, str(DEFAULT_LINK_BUCKETS))),
        )
    return store.note(LINK_BUCKETS)


def with_bucket(store: TableStore, df: DataFrame) -> DataFrame:
    """Add each link's hash ``bucket``, so that a micro-batch reads stored state only for its own buckets."""
    return df.withColumn(
        "bucket", expr(f"CAST(pmod(xxhash64(link), {get_bucket_count(store)}) AS int)")
    )


def distinct_values(df: DataFrame, expression: str) -> list:
    """Collect the distinct values of a low-cardinality expression, such as a bucket, week or hour."""
    return [value for (value,) in df.selectExpr(expression).distinct().collect()]


@dataclass(frozen=True)
class LinkState:
    """A state table of ``link``, a sighting's ordering and value columns, and ``bucket``.

    ``best`` is ``F.min`` to keep the first sighting or ``F.max`` to keep the latest. A micro-batch appends only
    its new best sightings. After ``max_appends`` appends, a bucket is compacted to remove superseded rows.
    """

    table: Table
    best: Callable[[Column], Column]
    max_appends: int = 16

    def moves(self, store: TableStore, batch_df: DataFrame) -> DataFrame:
        """Return state deltas: new best sightings with ``weight`` 1, and retractions of superseded ones with -1."""
        state_df = store.read(self.table).filter(
            col("bucket").isin(distinct_values(batch_df, "bucket"))
        )
        state_df = state_df.join(batch_df.select("link").distinct(), "link", "semi")
        candidates_df = state_df.withColumn("is_stored", lit(True)).unionByName(
            batch_df, allowMissingColumns=True
        )
        previous_best = self.best(when(col("is_stored"), self._sighting)).alias("old")
        return materialize(
            self._winners(candidates_df, previous_best)
            .filter("NOT winner <=> old")
            .selectExpr(
                "link", "bucket", "stack(2, 1, winner, -1, old) AS (weight, sighting)"
            )
            .filter("sighting IS NOT NULL")
            .select("link", "sighting.*", "bucket", "weight")
        )

    def record(self, store: TableStore, deltas_df: DataFrame) -> None:
        """Append the new best sightings from :meth:`moves`, and compact buckets that exceed ``max_appends``."""
        store.append(
            self.table, deltas_df.filter("weight > 0").hint("rebalance", "bucket")
        )
        if buckets_to_compact := [
            int(bucket)
            for bucket, folder_count in store.partitions(self.table).items()
            if folder_count > self.max_appends
        ]:
            best_df = self._winners(
                store.read(self.table).filter(col("bucket").isin(buckets_to_compact))
            )
            compacted_df = best_df.select("link", "winner.*", "bucket")
            store.replace_partitions(
                self.table, compacted_df.hint("rebalance", "bucket")
            )

    @property
    def _sighting(self) -> Column:
        return struct(*self.table.columns[1:-1])

    def _winners(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            with_link_hash(df)
            .groupBy(*LINK_KEY, "bucket")
            .agg(self.best(self._sighting).alias("winner"), *extra_aggs)
        )
