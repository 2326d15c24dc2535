"""Queries that run the corpus operators on a directory of Parquet tables, each called as ``query(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Queries that produce files write them to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from forecourt.llm.bpe import Vocabulary, encode_texts
from forecourt.llm.decontamination import flag_contaminated
from forecourt.llm.language import fit_language_filters, identify_languages
from forecourt.llm.licenses import LicenseRule, parse_rules, scan_licenses
from forecourt.llm.main_text import extract_main_text, fit_block_model
from forecourt.llm.near_duplicates import ChosenPathJoinConfig, group_near_duplicates
from forecourt.llm.neighbours import find_nearest_neighbours
from forecourt.llm.pieces import default_tokenizer_file
from forecourt.llm.quality import rank_by_labels
from forecourt.llm.sharding import SHARD_COLUMNS, text_bytes, write_shards
from forecourt.llm.token_files import (
    LibraryTokenizer,
    read_token_files,
    write_token_files,
)
from forecourt.sources.scratch import new_scratch_path

# Phrases that are always reported, even when they occur inside a more specific detection.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary token files, and read back each document's start offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        LibraryTokenizer(default_tokenizer_file()),
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.8 on four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        ChosenPathJoinConfig(shingle_words=4),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The labels of a quarter of the ids are held out for evaluation."""
    held_out = in_fold(2, 4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores_df = rank_by_labels(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).scores()
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts, notices and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_model(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and :data:`BASE_PHRASES` positions. ``score`` is the highest confidence."""
    rules = parse_rules()
    base_rules = [
        LicenseRule(label, ("license",), phrase, 0.75)
        for phrase, label in BASE_PHRASES.items()
    ]
    scanned_df = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), rules + base_rules
    ).selectExpr(
        "*",
        f"filter(detections, found -> found.rule >= {len(rules)}) AS base",
        "filter(detections, found -> NOT found.suppressed) AS standing",
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, standing.label)), ',') AS labels",
        "coalesce(array_max(standing.confidence), 0D) AS score",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and read back each document's shard assignment."""
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "shards"),
    )
    return sharded_df.select("doc_id", *SHARD_COLUMNS, text_bytes().alias("n_bytes"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, Vocabulary(default_tokenizer_file()), decode=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth of the ids are held out of training to evaluate the filters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        docs, fit_language_filters(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
