"""Parse stored HTML pages down to the few hundred bytes per page that the warehouse needs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import Table
from forecourt.session import repartition_for_parsing
from forecourt.sources import markup
from forecourt.sources.markup import PageParser, SiteLayout

# Pickle the parser module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(markup)

_CARD_DDL = (
    "struct<card_pos:int,car_type:string,car_year:string,model_name:string,"
    "price_raw:string,location:string,seller:string,href:string>"
)
_FETCH_DDL = "page_id bigint, url string, page_kind string, fetched_at timestamp_ntz, has_html boolean"
_PARSER_OUTPUT_DDL = (
    f"{_FETCH_DDL}, cards array<{_CARD_DDL}>, notes string, specs map<string,string>"
)
PARSED_PAGES = Table(
    "parsed_pages",
    f"{_FETCH_DDL}, cards array<{_CARD_DDL}>, posted_raw string, views_raw string, specs map<string,string>",
)

# Match the Vietnamese for "posted on <date>" and "viewed <count> times" in the notes of a detail page.
POSTED_PATTERN = r"(?U)Đăng\s+ngày\s+(\d{1,2}/\d{1,2}/\d{4})"
VIEWS_PATTERN = r"(?U)Xem\s+(\d+)\s+lượt"


def parse_pages(
    pages_df: DataFrame,
    layout: SiteLayout = SiteLayout(),
    kinds: Sequence[str] = ("list", "detail"),
) -> DataFrame:
    """Parse pages before any join, so that only the extracted fields are shuffled. Also supports streaming input.

    The result has one row per page: list pages populate ``cards``, and detail pages populate
    ``posted_raw``, ``views_raw`` and ``specs``. These columns are empty for failed fetches and for pages
    not in ``kinds``. Spark cannot push filters down through this step, so filter the pages first.
    """
    fetch_columns = ["page_id", "url", "page_kind", "fetched_at"]
    return (
        repartition_for_parsing(pages_df)
        .selectExpr(*fetch_columns, "coalesce(html != '', false) AS has_html", "html")
        .withColumn("html", when(col("page_kind").isin(*kinds), col("html")))
        .mapInArrow(_make_batch_parser(layout), _PARSER_OUTPUT_DDL)
        .selectExpr(
            *fetch_columns,
            "has_html",
            "cards",
            f"regexp_extract(notes, r'{POSTED_PATTERN}', 1) AS posted_raw",
            f"regexp_extract(notes, r'{VIEWS_PATTERN}', 1) AS views_raw",
            "specs",
        )
    )


def _make_batch_parser(
    layout: SiteLayout,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that replaces each page's ``html`` with its cards, notes and specs."""
    schema = to_arrow_schema(StructType.fromDDL(_PARSER_OUTPUT_DDL))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PageParser(layout)
        for batch in batches:
            parsed_columns = {"cards": [], "notes": [], "specs": []}
            for kind, page in zip(batch["page_kind"].to_pylist(), batch["html"]):
                html = page.as_py() or ""
                notes, specs = parser.details(html) if kind == "detail" else ("", [])
                parsed_columns["cards"].append(
                    parser.cards(html) if kind == "list" else []
                )
                parsed_columns["notes"].append(notes)
                parsed_columns["specs"].append(specs)
            arrays = [
                pa.array(values, schema.field(name).type)
                for name, values in parsed_columns.items()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("html").columns, *arrays], schema.names
            )

    return parse_batches
