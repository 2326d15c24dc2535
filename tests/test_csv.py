"""Tests for delivered CSV files and the raw store. The malformed files are synthetic."""

import csv
from random import Random

import pytest

from forecourt.plans.raw_layer import archive_sightings
from forecourt.queries import intake
from forecourt.schemas import FEED_ORDER, HEADERS, RAW_FILES, RAW_LISTINGS
from forecourt.sources.delivered import parse_file_records, split_files
from forecourt.sources.raw_csv import read_raw_csv, write_raw_csv
from tests.support import brute_force
from tests.support.compare import assert_same_rows, values
from tests.support.rows import day, create_df, read_rows, make_sighting

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample", "odd", "empty"], indirect=True
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "new files").mkdir()
    return tmp_path / "new files"


@pytest.fixture
def tiny_blocks(spark):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def make_raw_files(contents):
    return [
        {
            "file_id": file_id,
            "batch_date": day(1),
            "file_name": f"{file_id}.csv",
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def get_expected_sightings(files):
    return [row for file in files for row in brute_force.parse_file_sightings(file)]


@parametrize_datasets
def test_read_raw_files_matches_reference(spark, folder):
    assert_same_rows(
        intake.read_raw_files(spark, folder),
        get_expected_sightings(read_rows(folder, RAW_FILES)),
    )


@parametrize_datasets
def test_audit_raw_files_matches_reference(spark, folder):
    files, expected = read_rows(folder, RAW_FILES), []
    for file in files:
        records = brute_force.parse_csv_records(file["content"])
        known_header_count = (
            len({name.strip() for name in records[0]} & set(HEADERS.values()))
            if records
            else None
        )
        same_content_ids = [
            other["file_id"] for other in files if other["content"] == file["content"]
        ]
        expected.append(
            {
                "file_id": file["file_id"],
                "batch_date": file["batch_date"],
                "status": "ok" if records else "broken" if records is None else "empty",
                "records": len(records) - 1 if records else None,
                "missing_headers": (
                    len(HEADERS) - known_header_count if records else None
                ),
                "ignored_headers": (
                    len(records[0]) - known_header_count if records else None
                ),
                "copy_of": (
                    min(same_content_ids)
                    if min(same_content_ids) < file["file_id"]
                    else None
                ),
            }
        )
    assert_same_rows(intake.audit_raw_files(spark, folder), expected)


def test_parses_random_quotes_commas_and_line_endings(spark):
    random = Random(1)
    fragments = ['"', '"', '""', ",", "\n", "\r\n", "\r", " ", "\\", ".", "ă", "N/A"]
    header = 'Link xe,"Tên xe", Nơi bán ,Link xe\n'
    files = make_raw_files(
        header + "".join(random.choices(fragments, k=random.randrange(14)))
        for _ in range(3000)
    )
    assert_same_rows(
        parse_file_records(split_files(create_df(spark, RAW_FILES, files))),
        get_expected_sightings(files),
    )


def test_large_cells_and_files_are_not_truncated(spark):
    cell = 'a "b",\n' * 200_000
    files = make_raw_files(
        ['Link xe\n"' + cell.replace('"', '""') + '"', "Link xe\n" + "x\n" * 100_000]
    )
    counts_df = (
        parse_file_records(split_files(create_df(spark, RAW_FILES, files)))
        .groupBy("link")
        .count()
    )
    assert values(counts_df, "link", "count") == [(cell, 1), ("x", 100_000)]


def test_raw_store_round_trips_arbitrary_text(spark, tmp_path):
    random, fragments = Random(2), [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "🚗",
        "N/A",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(6))) for _ in range(2000)
    ] + ["x" * 2_000_000]
    rows = [
        make_sighting(1 + seq % 2, seq, text, type_year=text, year_raw=text)
        for seq, text in enumerate(texts)
    ]
    assert write_raw_csv(create_df(spark, RAW_LISTINGS, rows), str(tmp_path)) == len(
        rows
    )
    assert_same_rows(read_raw_csv(spark, str(tmp_path)), rows)


def test_raw_store_appends_files_with_headers_to_date_partitions(spark, tmp_path):
    write_raw_csv(
        create_df(
            spark, RAW_LISTINGS, [make_sighting(1, 1, "a"), make_sighting(2, 1, "b")]
        ),
        str(tmp_path),
    )
    write_raw_csv(
        create_df(spark, RAW_LISTINGS, [make_sighting(2, 2, None)]), str(tmp_path)
    )

    assert values(
        read_raw_csv(spark, str(tmp_path), days=[day(2), day(9)]), "seq", "link"
    ) == [(1, "b"), (2, "")]
    files = list(tmp_path.glob("batch_date=2024-03-02/*.csv"))
    headers = [
        next(csv.reader(file.read_text(encoding="utf-8").splitlines()))
        for file in files
    ]
    assert headers == [[*HEADERS.values(), "seq"]] * 2


def test_next_write_does_not_commit_leftover_files_from_crashed_write(spark, tmp_path):
    df = create_df(spark, RAW_LISTINGS, [make_sighting(1, 1, "a")])
    path = tmp_path / "raw"
    write_raw_csv(df, str(path / "_temporary" / "0" / "task_1_0001_m_000000"))
    assert archive_sightings(df, str(path), FEED_ORDER) == 1
    assert values(read_raw_csv(spark, str(path)), "link") == [("a",)]
