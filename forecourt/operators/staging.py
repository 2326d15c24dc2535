"""Upsert sightings into the staging table, which holds the latest state of each link."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from forecourt.functions.text import blank, blank_sql
from forecourt.functions.time import timestamp_literal
from forecourt.operators.joins import filter_by_ids
from forecourt.operators.numbering import with_row_number
from forecourt.operators.ordering import PARTITION_BY_LINK_SQL, LINK_KEY, with_link_hash
from forecourt.operators.validation import (
    IS_ACCEPTED,
    IS_REJECTED,
    select_listing_columns,
)
from forecourt.schemas import (
    DATA_COLUMNS,
    FEED_ORDER,
    FILE_ORDER,
    PAGE_ORDER,
    REJECTS,
    STAGING,
)

# Per source type (pages, files): the base seq offset and the number of bits reserved for the card or record index.
_SEQ_LAYOUTS = {PAGE_ORDER: (2**61, 20), FILE_ORDER: (2**62, 36)}
_SHOULD_UPSERT_SQL = """
    old.id IS NULL
    OR new.batch_date > old.batch_date
    OR new.batch_date = old.batch_date AND (new.wins_day OR new.seq > old.seq)
"""


def deduplicate_sightings(
    validated_df: DataFrame,
    order_columns: Sequence[str] = FEED_ORDER,
    per_day: bool = False,
) -> DataFrame:
    """Keep the latest accepted sighting per link (or per link and day) and one copy of each rejected sighting.

    All input columns are sorted and shuffled after a partial aggregation. ``first_seen`` is the
    earliest position in each group of duplicates, and ``sightings`` is the group's row count.
    """
    position_sql = f"struct(batch_date, {', '.join(order_columns)})"
    dedup_keys = [
        blank("link"),
        expr(f"if({IS_REJECTED}, {position_sql}, NULL)"),
        *(["batch_date"] if per_day else []),
    ]
    return (
        validated_df.groupBy(xxhash64(*dedup_keys), *dedup_keys)
        .agg(
            expr(
                f"max_by(struct({', '.join(validated_df.columns)}), {position_sql}) AS last"
            ),
            expr(f"min({position_sql}) AS first_seen"),
            expr("count(*) AS sightings"),
        )
        .select("last.*", "first_seen", "sightings")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows in the quarantine schema. Position columns missing from the source are null."""
    missing_columns = (
        f"NULL AS {name}"
        for name in REJECTS.columns
        if name not in validated_df.columns
    )
    return REJECTS.conform(
        validated_df.filter(IS_REJECTED).selectExpr("*", *missing_columns)
    )


def seq_sql(order_columns: Sequence[str]) -> str:
    """Return SQL that encodes a sighting's position within its day as one number, independent of other rows.

    Feed rows sort first, then pages, then files. The result is null beyond 2^40 pages or 2^24 files.
    """
    if tuple(order_columns) == FEED_ORDER:
        return "seq"
    (source_col, index_col), (offset, bits) = (
        order_columns,
        _SEQ_LAYOUTS[tuple(order_columns)],
    )
    in_range = f"{source_col} BETWEEN {-(2 ** (60 - bits))} AND {2 ** (60 - bits) - 1} AND {index_col} < {2**bits}"
    return f"if({in_range}, {offset} + {source_col} * {2**bits} + {index_col}, NULL)"


def to_upsert_candidates(
    deduplicated_df: DataFrame, order_columns: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Convert the accepted rows from :func:`deduplicate_sightings` to typed upsert candidates with position columns."""
    position_columns = (
        column for column in _position_columns(order_columns) if column != "first_seen"
    )
    return select_listing_columns(
        deduplicated_df.filter(IS_ACCEPTED), *position_columns
    )


def get_latest_positions(
    sightings_df: DataFrame, order_columns: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the ``sighting_id`` and position of each link's latest accepted sighting.

    The link is the only listing text column read.
    """
    keys_df = sightings_df.filter(IS_ACCEPTED).select(
        "sighting_id", "link", "batch_date", *order_columns, "reasons"
    )
    return deduplicate_sightings(keys_df, order_columns).selectExpr(
        "sighting_id", f"{blank_sql('link')} AS link", *_position_columns(order_columns)
    )


def _position_columns(order_columns: Sequence[str]) -> list[str]:
    """Return the select expressions for a sighting's position.

    Rows from files or pages have ``wins_day`` set: they overwrite a stored row from the same day regardless of ``seq``.
    """
    position_exprs = [
        f"coalesce({seq_sql(order_columns)}, 0) AS seq",
        *(name for name in order_columns if name != "seq"),
    ]
    return [
        "batch_date",
        *position_exprs,
        "first_seen",
        f"{tuple(order_columns) != FEED_ORDER} AS wins_day",
    ]


def with_first_seen_index(listings_df: DataFrame) -> DataFrame:
    """Add ``slot``, a 1-based row number in first-seen order, to the output of :func:`deduplicate_sightings`."""
    sort_columns = (
        f"first_seen.{name}" for name in listings_df.schema["first_seen"].dataType.names
    )
    return with_row_number(listings_df, [*sort_columns, "link"], "slot")


def get_latest_stored_ids(stored_df: DataFrame) -> DataFrame:
    """Return the latest row's ``id`` and the row count (``rows``) for each link in an external staging table."""
    latest_id = expr("max(struct(batch_date, seq, id)).id AS id")
    return (
        with_link_hash(stored_df)
        .groupBy(*LINK_KEY)
        .agg(latest_id, expr("count(*) AS rows"))
    )


def plan_upsert_actions(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the rows of ``latest_df`` to upsert into staging, with their ``action`` and, for updates, the stored ``id``."""
    return (
        with_link_hash(latest_df)
        .alias("new")
        .join(with_link_hash(stored_df).alias("old"), list(LINK_KEY), "left")
        .filter(_SHOULD_UPSERT_SQL)
        .selectExpr(
            "new.*", "old.id", "if(old.id IS NULL, 'insert', 'update') AS action"
        )
    )


def get_upsert_values(sightings_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return the typed data columns of the sightings selected by :func:`plan_upsert_actions`, keyed by ``sighting_id``."""
    return select_listing_columns(
        filter_by_ids(sightings_df, actions_df.select("sighting_id")), "sighting_id"
    ).drop("link")


def build_upsert_rows(
    stored_df: DataFrame,
    actions_df: DataFrame,
    values_df: DataFrame,
    run_time: datetime,
    id_floor: int = 0,
) -> DataFrame:
    """Build the staging rows to upsert from ``actions_df`` and ``values_df``.

    An update overwrites the whole row, even with blank values. Existing ids never change. New links get
    sequential ids in first-seen order, starting after the greater of the highest stored id and ``id_floor``.
    """
    new_id = stored_df.selectExpr(f"greatest(max(id), {id_floor}, 0)").scalar() + col(
        "slot"
    )
    new_links_df = with_first_seen_index(
        actions_df.filter("id IS NULL").select("sighting_id", "link", "first_seen")
    )
    upserts_df = actions_df.join(
        new_links_df.select("sighting_id", "slot"), "sighting_id", "left"
    ).join(values_df, "sighting_id")
    return STAGING.conform(
        upserts_df.withColumns(
            {"id": coalesce("id", new_id), "updated_at": timestamp_literal(run_time)}
        )
    )


def build_change_feed(stored_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the inserts and updates from loading ``accepted_df`` into ``stored_df`` day by day, excluding no-ops.

    Sightings are deduplicated per link and day first, so each window partition is bounded by the number of days.
    """
    data_struct_sql = f"struct({', '.join(DATA_COLUMNS)})"
    daily_df = (
        with_link_hash(accepted_df)
        .groupBy(*LINK_KEY, "batch_date")
        .agg(
            expr("max(seq) AS seq"),
            expr(f"max_by({data_struct_sql}, seq) AS data"),
            expr("false AS is_stored"),
        )
    )
    current_df = stored_df.selectExpr(
        "link", "batch_date", "seq", f"{data_struct_sql} AS data", "true AS is_stored"
    )
    versions_df = daily_df.unionByName(with_link_hash(current_df))
    window_sql = f"{PARTITION_BY_LINK_SQL} ORDER BY batch_date, seq, is_stored"
    changed_columns_sql = ", ".join(
        f"if(data.{name} <=> before.{name}, NULL, '{name}')"
        for name in sorted(DATA_COLUMNS)
    )
    return (
        versions_df.selectExpr(
            "*",
            f"lag(data) OVER ({window_sql}) AS before",
            f"lead(if(is_stored, true, NULL)) IGNORE NULLS OVER ({window_sql}) AS outdated",
        )
        .filter("NOT is_stored AND outdated IS NULL AND NOT data <=> before")
        .selectExpr(
            "link",
            "batch_date",
            "seq",
            "if(before IS NULL, 'insert', 'update') AS action",
            f"if(before IS NULL, '', concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )
