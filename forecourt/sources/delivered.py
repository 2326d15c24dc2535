"""Parser for externally delivered CSV files with schema drift.

Spark's CSV reader maps columns by position and cannot reject a file as a whole. Here each file is
one row of text that is split into records and cells by regular expressions, and mapped to the raw
columns by its own header. The patterns never backtrack, so parsing time is linear in file size.
Files on disk, which may be of any size, are parsed by :mod:`forecourt.sources.large_csv` with the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.text import blank_sql
from forecourt.schemas import HEADERS, RAW_COLUMNS, RAW_FILES
from forecourt.session import repartition_for_parsing

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PATTERN = f'"({_QUOTED_CONTENT_PATTERN})"'
# Matches up to the next comma or line ending. Quotes and a lone carriage return are treated as literals.
_UNQUOTED_PATTERN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
# A cell that starts with a quote only matches if the quote is closed.
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_LINE_END_PATTERN = r"\r?\n"
# Appended on its own line after the last record. It is the only text left after parsing a well-formed file.
_END_SENTINEL = "."


def is_record_sql(text: str) -> str:
    """Return SQL that checks whether the text is exactly one record, including its line ending."""
    return rf"(({text}) RLIKE r'\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+{_LINE_END_PATTERN}\z')"


def cell_count_sql(record: str) -> str:
    """Return SQL that counts a record's cells by prepending a comma and counting the commas outside quotes."""
    return f"(size(split(regexp_replace(',' || {record}, r',{_QUOTED_PATTERN}', ','), ',')) - 1)"


def header_sql(record: str) -> str:
    """Return SQL that extracts the trimmed column names from a header record."""
    return rf"transform({_cell_values_sql(record)}, name -> regexp_replace(name, r'(?U)\A\s+|\s+\z', ''))"


def column_positions_sql(header: str) -> str:
    """Return SQL for the 1-based position of each raw column in a header, or 0 if the column is missing."""
    return (
        "array("
        + ", ".join(
            f"CAST(array_position({header}, '{name}') AS int)"
            for name in HEADERS.values()
        )
        + ")"
    )


def _cell_values_sql(record: str) -> str:
    """Return SQL that extracts a record's unquoted cell values."""
    quoted_content = (
        f"""replace(regexp_extract(cell, r'^{_QUOTED_PATTERN}', 1), '""', '"')"""
    )
    unquoted = f"""if(startswith(cell, '"'), {quoted_content} || regexp_replace(cell, r'^{_QUOTED_PATTERN}', ''), cell)"""
    return f"transform(regexp_extract_all({record}, r'({_CELL_PATTERN})(?:,|{_LINE_END_PATTERN})', 1), cell -> {unquoted})"


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``header``, ``records`` and ``positions`` of the raw columns.

    A file is ``broken`` if a quote is never closed or a record has more cells than the header, ``empty``
    if it has no header, and ``ok`` otherwise. Only ``ok`` files have records. Positions are 1-based,
    with 0 for a missing column.
    """
    first_record = rf"regexp_extract(_text, r'\A(?: *+{_LINE_END_PATTERN})*+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+{_LINE_END_PATTERN})', 1)"
    # Matches one record with no more cells than the header, falling back to the rest of the file.
    segment_pattern = f"r'{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,' || greatest(size(header) - 1, 0) || r'}}+{_LINE_END_PATTERN}|(?s:.++)'"
    segments = rf"filter(regexp_extract_all(_text, {segment_pattern}, 0), piece -> piece NOT RLIKE r'\A *+{_LINE_END_PATTERN}')"
    status = f"""
        CASE WHEN element_at(_pieces, -1) != '{_END_SENTINEL}' THEN 'broken'
             WHEN size(_pieces) = 1 THEN 'empty' ELSE 'ok' END
    """
    text = rf"if(startswith(content, '\uFEFF'), substring(content, 2), content) || '\n{_END_SENTINEL}'"
    return (
        repartition_for_parsing(files_df)
        .selectExpr("*", f"{text} AS _text")
        .selectExpr("*", f"{header_sql(first_record)} AS header")
        .selectExpr(*files_df.columns, "header", f"{segments} AS _pieces")
        .selectExpr(
            *files_df.columns,
            f"{status} AS status",
            "header",
            f"{column_positions_sql('header')} AS positions",
            f"if({status} = 'ok', slice(_pieces, 2, size(_pieces) - 2), NULL) AS records",
        )
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, or a single row if there are none. Broken files keep their content.

    Write the result out before passing it to both :func:`parse_file_records` and :func:`get_broken_files`,
    so that files are split only once and the records of a very large file are distributed across many tasks.
    """
    return (
        inspect_files(files_df)
        .withColumn("content", expr("if(status = 'broken', content, NULL)"))
        .selectExpr(
            *RAW_FILES.columns,
            "status",
            "positions",
            "posexplode_outer(records) AS (offset, record)",
        )
    )


def parse_file_records(split_df: DataFrame) -> DataFrame:
    """Parse records into the 18 raw columns. Missing columns, cells and values all become ``''``."""
    position_columns = ["file_id", "CAST(offset + 1 AS bigint) AS row_no", "batch_date"]
    cells = f"transform({_cell_values_sql('record')}, value -> {blank_sql('value')}) AS cells"
    mapped_columns = (
        f"coalesce(get(cells, positions[{index}] - 1), '') AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    )
    return (
        split_df.filter("record IS NOT NULL")
        .selectExpr(*position_columns, "positions", cells)
        .selectExpr("file_id", "row_no", "batch_date", *mapped_columns)
    )


def get_broken_files(split_df: DataFrame) -> DataFrame:
    """Return malformed files with their full content, so that they can be repaired and redelivered."""
    return split_df.filter("status = 'broken'").selectExpr(*RAW_FILES.columns)
