"""Read delivered CSV files of any size from disk. Files are split across tasks, each holding at most one block.

A quoted field may contain line breaks, so a block's text alone does not show whether it starts inside quotes.
However, a line can only preserve, toggle or set the quote state. Each block therefore evaluates its lines for
both possible initial states, and a pass over one summary row per block then resolves the actual initial state.
The text is materialized once, compressed, and only headers and multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from forecourt.operators.joins import lookup_join, union_all
from forecourt.operators.numbering import with_row_number
from forecourt.schemas import Table
from forecourt.sources.delivered import (
    cell_count_sql,
    header_sql,
    is_record_sql,
    column_positions_sql,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import TableStore

DELIVERED_FILES = Table(
    "delivered_files",
    "file_id bigint, batch_date date, path string, bytes bigint, modified bigint",
)

_FILE_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_FILE_KEY_COLUMNS = ["path", "bytes", "modified"]


def register_files(store: TableStore, path: str) -> DataFrame:
    """Register the ``*.csv`` files under a directory in the store and return them with their ``file_id``.

    New and modified files get IDs above all existing ones, in path order. A file's batch date is
    the last ``yyyy-mm-dd`` in its path; a path without a date raises an error.
    """
    batch_date_sql = (
        r"try_cast(regexp_extract(path, r'.*(\d{4}-\d\d-\d\d)', 1) AS date)"
    )
    listed_df = store.spark.read.load(
        path, "binaryFile", **_FILE_LISTING_OPTIONS
    ).selectExpr(
        f"coalesce({batch_date_sql}, raise_error('no date in the path of ' || path)) AS batch_date",
        "_metadata.file_path AS path",
        "length AS bytes",
        "unix_micros(modificationTime) AS modified",
    )
    registered_df = store.read(DELIVERED_FILES)
    new_files_df = with_row_number(
        listed_df.join(registered_df, _FILE_KEY_COLUMNS, "anti"), ["path"], "slot"
    )
    max_file_id = registered_df.selectExpr("greatest(max(file_id), 0)").scalar()
    store.append(
        DELIVERED_FILES, new_files_df.withColumn("file_id", max_file_id + col("slot"))
    )
    return materialize(
        store.read(DELIVERED_FILES).join(listed_df, _FILE_KEY_COLUMNS, "semi")
    )


def split_files_on_disk(store: TableStore, path: str) -> DataFrame:
    """Split the files from :func:`register_files` into records, like :func:`forecourt.sources.delivered.split_files`.

    A malformed file stays on disk, so its row has the path as ``file_name`` and null ``content``.
    """
    files_df = register_files(store, path)
    lines_df = lookup_join(
        _with_block_quote_states(_read_lines(store.spark, path)),
        files_df.select("path", "file_id"),
        ["path"],
        "inner",
    )
    lines_df = lines_df.drop("path").selectExpr(
        "*", f"if(ends[0] = 0, {cell_count_sql('line')}, NULL) AS cells"
    )
    records_df, file_summaries_df = _assemble_records(materialize(lines_df, "zstd"))
    layouts_df = materialize(
        files_df.join(file_summaries_df, "file_id").selectExpr(
            "file_id",
            "batch_date",
            "path",
            f"{column_positions_sql('header')} AS positions",
            "is_unclosed OR cells > array_size(header) AS is_broken",
        )
    )

    valid_df = lookup_join(
        records_df,
        layouts_df.filter("NOT is_broken").drop("path", "is_broken"),
        ["file_id"],
        "inner",
    )
    rejected_df = layouts_df.filter("is_broken").selectExpr(
        "file_id",
        "batch_date",
        "path AS file_name",
        "CAST(NULL AS string) AS content",
        "'broken' AS status",
    )
    accepted_df = valid_df.selectExpr(
        "file_id",
        "batch_date",
        "'ok' AS status",
        "positions",
        "row_no - 1 AS offset",
        "record",
    )
    return rejected_df.unionByName(accepted_df, allowMissingColumns=True)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its terminator, its file ``block``, and a ``place`` that increases within the block."""
    return spark.read.text(path, lineSep="\n", **_FILE_LISTING_OPTIONS).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        r"make_valid_utf8(value) || '\n' AS line",
    )


def _with_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's start and end quote states (``before``, ``ends``) and running record count (``begun``).

    Each column is a pair: one value for starting outside quotes (state 0), and one for starting inside (state 1).
    ``ends`` is indexed by the line's initial state. ``before`` and ``begun`` are computed per block and indexed by
    the block's. ``lines_df`` must come directly from the scan, where a task reads the lines of a block in order.
    """

    def track_quote_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            boundaries = {
                end
                for name in ("path", "block")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for chunk in (
                batch[start:end] for start, end in pairwise([0, *sorted(boundaries)])
            ):
                if (
                    block := (chunk["path"][0].as_py(), chunk["block"][0].as_py())
                ) != current_block:
                    current_block = block
                    state = np.arange(2)
                    record_count = 0
                from_outside, from_inside = (
                    chunk["ends"].flatten().to_numpy().reshape(-1, 2).T
                )
                flips = np.cumsum(from_outside > from_inside)
                last_set = np.maximum.accumulate(
                    np.where(from_outside == from_inside, np.arange(len(chunk)), -1)
                )[:, None]
                after = (
                    np.where(last_set < 0, state, (from_outside + flips)[last_set])
                    + flips[:, None]
                ) % 2
                before = np.vstack([state, after[:-1]]).astype(np.int32)
                running_counts = record_count + np.cumsum(
                    (before == 0) & ~np.asarray(chunk["is_blank"])[:, None], axis=0
                )
                state = after[-1]
                record_count = running_counts[-1]
                offsets = np.arange(0, before.size + 1, 2, dtype=np.int32)
                pairs = (
                    pa.ListArray.from_arrays(offsets, values.ravel())
                    for values in (before, running_counts)
                )
                yield pa.record_batch(
                    [*chunk.columns, *pairs], [*chunk.schema.names, "before", "begun"]
                )

    end_state_exprs = (
        f"CAST(NOT {is_record_sql(text)} AS int)" for text in ("line", "'\"' || line")
    )
    lines_df = lines_df.selectExpr(
        "*",
        f"array({', '.join(end_state_exprs)}) AS ends",
        r"line RLIKE r'\A *+\r?\n' AS is_blank",
    )
    input_ddl = ", ".join(f"{name} {dtype}" for name, dtype in lines_df.dtypes)
    return lines_df.mapInArrow(
        track_quote_state, f"{input_ddl}, before array<int>, begun array<bigint>"
    )


def _assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each data ``record`` with its ``row_no``, and a summary of each file.

    A summary holds the ``header``, the maximum ``cells`` per record, and ``is_unclosed`` for a file that ends inside
    quotes, which yields no records. Summaries reuse the passes that number the records, so they need no extra scan.
    """
    file_window = "PARTITION BY file_id ORDER BY block"
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        expr(
            "array(max_by(ends[before[0]], place), max_by(ends[before[1]], place)) AS ends"
        ),
        expr("array(max(begun[0]), max(begun[1])) AS begun"),
        expr(
            "array(max(if(before[0] = 0, cells, NULL)), max(if(before[1] = 0, cells, NULL))) AS cells"
        ),
    )
    blocks_df = materialize(
        _propagate_quote_state(blocks_df, file_window).selectExpr(
            "file_id",
            "block",
            "before[0] AS start",
            f"sum(begun[before[0]]) OVER ({file_window}) - begun[before[0]] AS earlier",
            f"first(ends[before[0]]) OVER ({file_window} DESC) = 1 AS is_unclosed",
            "cells[before[0]] AS cells",
        )
    )
    numbered_df = lookup_join(
        lines_df,
        blocks_df.filter("NOT is_unclosed").drop("cells"),
        ["file_id", "block"],
        "inner",
    ).selectExpr(
        "*",
        "earlier + begun[start] - 1 AS row_no",
        "before[start] = 0 AND ends[0] = 0 AS is_whole",
    )
    non_blank_df = numbered_df.filter("NOT (is_whole AND is_blank)")
    is_single_line_record = expr("is_whole AND row_no > 0")
    single_line_df = non_blank_df.filter(is_single_line_record).selectExpr(
        "file_id", "row_no", "line AS record"
    )
    # Extract the headers in the same pass that assembles multiline records.
    concat_lines = expr(
        "array_join(sort_array(collect_list(struct(block, place, line))).line, '') AS record"
    )
    assembled_df = (
        non_blank_df.filter(~is_single_line_record)
        .groupBy("file_id", "row_no")
        .agg(concat_lines)
    )
    assembled_df = materialize(
        assembled_df.selectExpr("*", f"{cell_count_sql('record')} AS cells"), "zstd"
    )

    file_summaries_df = (
        assembled_df.selectExpr(
            "file_id",
            "cells",
            f"if(row_no = 0, {header_sql('record')}, NULL) AS header",
        )
        .unionByName(
            blocks_df.select("file_id", "cells", "is_unclosed"),
            allowMissingColumns=True,
        )
        .groupBy("file_id")
        .agg(*(F.max(name).alias(name) for name in ("header", "cells", "is_unclosed")))
    )
    return (
        union_all([single_line_df, assembled_df.filter("row_no > 0").drop("cells")]),
        file_summaries_df,
    )


def _propagate_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Add ``before``, the quote state at the start of each row for both initial states of its window.

    It is derived from ``ends``: take the last state set by a preceding row, or else the initial state, and
    toggle it once for each toggling row since then.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_set_sql = (
        f"last(if(ends[0] = ends[1], ends[0] + flips, NULL), true) {over_preceding}"
    )
    state_exprs = (
        f"CAST((coalesce(last_set, {initial_state}) + flips) % 2 AS int)"
        for initial_state in (0, 1)
    )
    return (
        df.selectExpr("*", f"count_if(ends[0] > ends[1]) {over_preceding} AS flips")
        .selectExpr("*", f"{last_set_sql} AS last_set")
        .selectExpr(*df.columns, f"array({', '.join(state_exprs)}) AS before")
    )
