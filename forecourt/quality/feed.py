"""Data quality checks on the raw feed: file audits, daily row counts, column profiles and blanked details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.text import blank
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import LINK_KEY, with_link_hash
from forecourt.operators.validation import IS_ACCEPTED, get_linked_sightings, validate
from forecourt.schemas import RAW_COLUMNS, SPEC_COLUMNS
from forecourt.sources.delivered import inspect_files
from forecourt.sources.scratch import materialize


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each delivered file's read status, header drift and the file it duplicates, if any."""
    matched_header_count = "size(array_remove(positions, 0))"
    audit_df = materialize(
        inspect_files(files_df).selectExpr(
            "file_id",
            "batch_date",
            "status",
            "if(status = 'ok', CAST(size(records) AS bigint), NULL) AS records",
            f"if(status = 'ok', size(positions) - {matched_header_count}, NULL) AS missing_headers",
            f"if(status = 'ok', size(header) - {matched_header_count}, NULL) AS ignored_headers",
            "sha2(content, 256) AS digest",
        )
    )
    originals_df = audit_df.groupBy("digest").agg(expr("min(file_id) AS original"))
    return lookup_join(audit_df, originals_df, ["digest"]).selectExpr(
        *audit_df.columns[:-1], "nullif(original, file_id) AS copy_of"
    )


def compute_load_stats(raw_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Count delivered, duplicate, rejected and accepted rows per day, along with distinct and new links."""
    link_stats_df = (
        validate(raw_df)
        .groupBy(
            "batch_date",
            "seq",
            blank("link").alias("link"),
            expr(f"{IS_ACCEPTED} AS is_accepted"),
        )
        .count()
        .groupBy("batch_date", "link")
        .agg(
            expr("sum(count) AS rows"),
            expr("count(*) AS sightings"),
            expr("count_if(is_accepted) AS accepted"),
        )
        .selectExpr(
            "*",
            "min(if(accepted > 0, batch_date, NULL)) OVER (PARTITION BY link) AS first_day",
        )
        .join(
            staging_df.selectExpr("link", "true AS is_staged").distinct(),
            "link",
            "left",
        )
    )
    return link_stats_df.groupBy("batch_date").agg(
        expr("sum(rows) AS delivered"),
        expr("sum(rows - sightings) AS repeated"),
        expr("sum(sightings - accepted) AS rejected"),
        expr("sum(accepted) AS accepted"),
        expr("count_if(accepted > 0) AS links"),
        expr("count_if(batch_date = first_day AND is_staged IS NULL) AS new_links"),
    )


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Compute row, null, empty and exact distinct counts and the maximum length per day and raw column."""
    return (
        raw_df.unpivot("batch_date", RAW_COLUMNS, "column_name", "value")
        .groupBy("batch_date", "column_name", "value")
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(value = '', count, 0)) AS empty_count"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
        )
    )


def find_blanked_details(raw_df: DataFrame) -> DataFrame:
    """Find links whose latest sighting has no detail fields, and return their last populated details."""
    parsed_columns = ("posted_date", "views", "km")
    has_details = " OR ".join(
        [f"{name} IS NOT NULL" for name in parsed_columns]
        + [f"{name} != ''" for name in SPEC_COLUMNS]
    )
    details_struct = f"struct(batch_date AS good_date, seq AS good_seq, {', '.join(parsed_columns + SPEC_COLUMNS)})"
    return (
        with_link_hash(get_linked_sightings(raw_df))
        .groupBy(*LINK_KEY)
        .agg(
            expr("max(struct(batch_date, seq)) AS last"),
            expr(f"max(if({has_details}, {details_struct}, NULL)) AS good"),
        )
        .filter("good.good_date != last.batch_date OR good.good_seq != last.seq")
        .selectExpr("link", "last.batch_date AS blanked_date", "good.*")
    )
