"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    score found strength bin quality tokens template written window width start item_id leaking hash bytes row slot
    slot_bits shard prefix sketch digest node pool size kept component_id ids scan n_words rank leaves copy cell
    doc excerpt first
""".split()


def generate_text(
    seed: int, num_words: int = 60, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate deterministic random lowercase text that is distinct for each seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "\0",
    "naïve 語 🚗 end",
    generate_text(1),
    generate_text(1),
    generate_text(2, 150_000),
]


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns. Ids default to a sequence starting at 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
