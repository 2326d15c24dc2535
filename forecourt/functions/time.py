"""Date and time helpers. All timestamps are timezone-naive, so the session time zone does not affect them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def date_in_days(column: str, epoch_days: Iterable[int]) -> Column:
    """Return a predicate that matches the given ``unix_date`` day numbers and allows partition pruning."""
    return col(column).isin([expr(f"date_from_unix_date({day})") for day in epoch_days])


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamp columns, or null if ``end`` is before ``start``."""
    return expr(f"if({end} >= {start}, CAST({end} - {start} AS bigint), NULL)")
