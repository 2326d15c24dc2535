"""Price bands, and exact, overflow-safe sums and means."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN = "Unknown"


class PriceBand(NamedTuple):
    """A price range. In an ascending list of bands, only the last has no upper bound."""

    label: str
    lowest: int
    highest: int | None


# Price bands in VND ("T" is tỷ, a billion). A price on a shared boundary falls in the lower band.
PRICE_BANDS = (
    PriceBand("<200M", 0, 199_999_999),
    PriceBand("200-500M", 200_000_000, 500_000_000),
    PriceBand("500M-1T", 500_000_000, 1_000_000_000),
    PriceBand(">1T", 1_000_000_000, None),
)


def price_band(price: str, bands: Sequence[PriceBand] = PRICE_BANDS) -> Column:
    """Return the label of the first band that matches the price, or ``Unknown`` if the price is null."""
    *bounded_bands, top_band = bands
    cases = " ".join(
        f"WHEN {price} <= {band.highest} THEN '{band.label}'" for band in bounded_bands
    )
    return expr(
        f"CASE WHEN {price} IS NULL THEN '{UNKNOWN}' {cases} ELSE '{top_band.label}' END"
    )


def band_bounds(
    label: str, bands: Sequence[PriceBand] = PRICE_BANDS
) -> dict[str, Column]:
    """Return the ``bucket_min`` and ``bucket_max`` columns for a band label."""

    def build_bound_column(field: str) -> Column:
        bounds = {band.label: getattr(band, field) for band in bands}
        cases = " ".join(
            f"WHEN '{name}' THEN {value}L"
            for name, value in bounds.items()
            if value is not None
        )
        return expr(f"CASE {label} {cases} END")

    return {
        "bucket_min": build_bound_column("lowest"),
        "bucket_max": build_bound_column("highest"),
    }


def wide_sum_sql(amount: str) -> str:
    """Return the SQL expression for :func:`wide_sum`."""
    bit_chunks = {
        2**42: f"({amount}) >> 42",
        2**21: f"(({amount}) >> 21) & {2**21 - 1}",
        1: f"({amount}) & {2**21 - 1}",
    }
    total = " + ".join(
        f"CAST(sum({chunk}) AS decimal(19,0)) * {weight}"
        for weight, chunk in bit_chunks.items()
    )
    return f"CAST(coalesce({total}, 0) AS decimal(38,0))"


def wide_sum(amount: str) -> Column:
    """Aggregate a bigint column into an exact decimal sum, or 0 if there are no non-null values.

    Summing a few billion prices overflows a bigint, and decimal addition is slow. Each 64-bit value is
    therefore split into three chunks that are summed separately, which is safe for four trillion rows per group.
    """
    return expr(wide_sum_sql(amount))


def exact_mean(total: str, count: str, precision: int = 18) -> Column:
    """Return ``total / count`` rounded half up to four decimals and then to two, or null on overflow or zero rows.

    Decimal division would add another rounding step at the sixth decimal, which can make the result a cent too high.
    Both roundings are therefore done in one integer division: half a ten-thousandth plus half a
    cent is 101/200 of a cent.
    """
    abs_total = f"abs(CAST({total} AS decimal(38,0)))"
    row_count = f"CAST({count} AS decimal(19,0))"
    cents = f"(({abs_total} * 20000 + {row_count} * 101) div ({row_count} * 200)) * if({total} < 0, -1, 1)"
    mean = f"try_cast(CAST({cents} AS decimal(19,0)) * 0.01 AS decimal({precision},2))"
    return expr(
        f"if({abs_total} < {row_count} * {10 ** (precision - 2)}, {mean}, NULL)"
    )
