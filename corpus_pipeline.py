"""Preprocess raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. The first four only filter ``documents``. Every result is checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.

The first stage drops null and empty texts, and the third drops duplicate rows. Texts are never truncated.
Nulls in other columns, and any extra columns, pass through the filters unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from forecourt.llm.bpe import Vocabulary, encode_texts
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.language import fit_language_filters, filter_by_language
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pieces import default_tokenizer_file
from forecourt.llm.quality import rank_by_labels
from forecourt.llm.queries import read_corpus_table
from forecourt.session import build_session
from forecourt.sources.scratch import materialize_result, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the languages labelled in ``docs``."""
    return filter_by_language(docs, fit_language_filters(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-ranked fraction of documents. Keep all unless ``labels`` has both good and bad examples."""
    return rank_by_labels(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` question, verbatim or with substituted values."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text."""
    encoded = encode_texts(docs, Vocabulary(default_tokenizer_file()), decode=True)
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", digest
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to ``documents``, return the final result and delete the intermediate results."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the ids, as Parquet")
    options = parser.parse_args()
    session = build_session()
    with scratch_scope(session):
        run(session, options.tables).write.parquet(options.output)
