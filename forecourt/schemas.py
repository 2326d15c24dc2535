"""Schema definitions for the raw feed and all warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, and optional partition column and upsert key."""

    name: str
    ddl: str
    partition: str | None = None
    key: str | None = None

    @property
    def changes(self) -> Table:
        """The change table that holds rows upserted since the last full rewrite."""
        return Table(f"{self.name}_changes", f"{self.ddl}, change_no int")

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column."""
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that Spark can prune joins against it."""
        columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return spark.range(0).selectExpr(*columns).limit(0)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


# Raw fields in file order: (column name, CSV header, maximum length in staging in characters).
RAW_FIELDS = (
    ("type_year", "Loại xe + Năm SX", 255),
    ("model_name", "Tên xe", 512),
    ("price_raw", "Giá xe_raw", 255),
    ("location", "Nơi bán", 255),
    ("seller", "Liên hệ", None),
    ("link", "Link xe", 1024),
    ("posted_raw", "Ngày đăng", 50),
    ("views_raw", "Lượt xem", 50),
    ("km_raw", "Số Km đã đi:", 50),
    ("condition", "Tình trạng:", 128),
    ("origin", "Xuất xứ:", 128),
    ("body_style", "Kiểu dáng:", 128),
    ("engine", "Động cơ:", 128),
    ("exterior_color", "Màu ngoại thất:", 128),
    ("interior_color", "Màu nội thất:", 128),
    ("seats_raw", "Số chỗ ngồi:", 32),
    ("doors_raw", "Số cửa:", 32),
    ("year_raw", "Năm sản xuất:", 32),
)
# The seller's contact text is limited by bytes in staging and by characters in the seller dimension.
SELLER_MAX_BYTES = 65535
SELLER_MAX_CHARS = 255

RAW_COLUMNS = tuple(column for column, _, _ in RAW_FIELDS)
HEADERS = {column: header for column, header, _ in RAW_FIELDS}
MAX_CHARS = {column: limit for column, _, limit in RAW_FIELDS if limit}
CARD_COLUMNS = RAW_COLUMNS[:6]
NOTE_COLUMNS = RAW_COLUMNS[6:8]
SPEC_COLUMNS = RAW_COLUMNS[9:]

# Sort keys that order raw records within a day, for each source type.
FEED_ORDER = ("seq",)
FILE_ORDER = ("file_id", "row_no")
PAGE_ORDER = ("page_id", "card_pos")

CRAWL_PAGES = Table(
    "crawl_pages",
    "page_id bigint, url string, page_kind string, fetched_at timestamp_ntz, html string",
)
RAW_FILES = Table(
    "raw_files", "file_id bigint, batch_date date, file_name string, content string"
)
RAW_LISTINGS = Table(
    "raw_listings", f"seq bigint, batch_date date, {string_columns_ddl(RAW_COLUMNS)}"
)
TITLE_LABELS = Table(
    "title_labels",
    "label_id bigint, title string, make string, model string, trim string",
)
AD_REVIEWS = Table(
    "ad_reviews",
    "review_id bigint, link string, reviewed_at timestamp_ntz, verdict string",
)
BROKEN_FILES = Table("broken_files", RAW_FILES.ddl)
REJECTS = Table(
    "rejected_listings",
    "batch_date date, seq bigint, file_id bigint, row_no bigint, page_id bigint, card_pos bigint, "
    f"{string_columns_ddl(RAW_COLUMNS)}, reasons string",
)

LISTING = Table(
    "listing",
    "type_year string, model_name string, price_raw string, price_vnd bigint, location string, "
    f"seller string, link string, posted_date date, views int, km int, {string_columns_ddl(SPEC_COLUMNS)}",
)
DATA_COLUMNS = tuple(column for column in LISTING.columns if column != "link")
ACCEPTED = Table("accepted_listings", f"seq bigint, batch_date date, {LISTING.ddl}")
STAGING = Table(
    "stg_listing",
    f"id bigint, {LISTING.ddl}, updated_at timestamp_ntz, batch_date date, seq bigint",
    key="id",
)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: the staging columns that form its natural key, and its attributes as DDL."""

    name: str
    identity: tuple[str, ...]
    attribute_ddl: str

    @property
    def sk(self) -> str:
        """The surrogate key column, in the dimension and in the fact table."""
        return f"{self.name}_sk"

    @property
    def key(self) -> str:
        """The business key column in cleansed staging."""
        return f"{self.name}_key"

    @property
    def table(self) -> Table:
        """The dimension table: surrogate key, business key, attributes and last-updated timestamp."""
        ddl = f"{self.sk} bigint, business_key string, {self.attribute_ddl}, updated_at timestamp_ntz"
        return Table(f"dim_{self.name}", ddl, key=self.sk)

    @property
    def attributes(self) -> list[str]:
        """The columns that a merge overwrites."""
        return self.table.columns[2:-1]


MODEL = Dimension(
    "model",
    ("model_name", "year_raw"),
    "model_name string, type_year string, model_year int, engine string, "
    "exterior_color string, interior_color string, seats int, doors int",
)
LOCATION = Dimension("location", ("location",), "location string")
SELLER = Dimension("seller", ("seller",), "seller string")
ORIGIN = Dimension("origin", ("origin",), "origin string")
CONDITION = Dimension("condition", ("condition",), "condition string")
BODY_STYLE = Dimension("body_style", ("body_style",), "body_style string")
DIMENSIONS = (MODEL, LOCATION, SELLER, ORIGIN, CONDITION, BODY_STYLE)

FACT = Table(
    "fact_listing",
    "fact_id bigint, model_sk bigint, location_sk bigint, seller_sk bigint, origin_sk bigint, "
    "condition_sk bigint, body_style_sk bigint, price_vnd bigint, km bigint, posted_date date, "
    "views int, link string, loaded_at timestamp_ntz, run_id bigint",
    partition="run_id",
)
WAREHOUSE_TABLES = (STAGING, FACT, *(dimension.table for dimension in DIMENSIONS))

PRICE_BY_MODEL = Table(
    "price_by_model",
    "id bigint, model_name string, model_year int, listings_count bigint, avg_price decimal(18,2), "
    "min_price decimal(18,2), max_price decimal(18,2), updated_at timestamp_ntz",
)
COUNT_BY_LOCATION = Table(
    "count_by_location",
    "id bigint, location string, listings_count bigint, avg_price decimal(18,2), updated_at timestamp_ntz",
)
VIEWS_BY_DAY = Table(
    "views_by_day",
    "id bigint, posted_date date, total_listings bigint, total_views bigint, "
    "avg_views_per_listing decimal(12,2), updated_at timestamp_ntz",
)
PRICE_HISTOGRAM = Table(
    "price_histogram",
    "id bigint, bucket_label string, bucket_min bigint, bucket_max bigint, listings_count bigint, "
    "avg_price decimal(18,2), updated_at timestamp_ntz",
)
TOP_LISTINGS = Table(
    "top_listings",
    "id bigint, source_fact_id bigint, model_name string, price_vnd bigint, views int, "
    "posted_date date, location string, link string, updated_at timestamp_ntz",
)
MARTS = (PRICE_BY_MODEL, COUNT_BY_LOCATION, VIEWS_BY_DAY, PRICE_HISTOGRAM, TOP_LISTINGS)

RUN_EVENTS = Table(
    "run_events",
    "log_id bigint, job_name string, step_name string, step_order int, event_time timestamp_ntz, "
    "status string, records_processed bigint, error_message string, log_file_path string",
)
RUN_LOG = Table(
    "run_log",
    "log_id bigint, job_name string, step_name string, step_order int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, status string, records_processed bigint, error_message string, "
    "log_file_path string",
)
# The steps of a daily run; step_order is the 1-based position in this tuple.
STEPS = ("extract", "load_staging", "load_warehouse", "refresh_marts")
