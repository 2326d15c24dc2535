"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample about ``size`` rows (all, if there are fewer) by a hash of ``keys``, independent of partitioning."""
    return df.filter(pmod(xxhash64(*keys), lit(max(df.count(), 1))) < size)


def collect_sample(df: DataFrame, size: int, *keys: str) -> pa.Table:
    """Collect up to ``size`` rows in deterministic order. Downsamples first, or every task would send that many."""
    return (
        sample_by_hash(df, 2 * size + 64, *keys)
        .orderBy(xxhash64(*keys))
        .limit(size)
        .toArrow()
    )
