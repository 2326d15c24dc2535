"""End-to-end tests for common CLI workflows."""

import json

import pytest

from forecourt.cli import main
from forecourt.schemas import RAW_LISTINGS
from forecourt.sources.control_log import ControlLog
from forecourt.sources.raw_csv import write_feed_files
from tests.support.compare import values
from tests.support.rows import create_df, make_sighting, write_tables


@pytest.fixture
def forecourt(spark, capsys, tmp_path):
    """Run a CLI command against the test store and return the counts it prints."""

    def run_command(*args):
        capsys.readouterr()
        main([*map(str, args), "--store", str(tmp_path / "store")])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def report(spark, tmp_path):
    """Run a named query against the test store and return its output as a DataFrame."""

    def run_query(name):
        main(
            [
                "query",
                name,
                "--tables",
                str(tmp_path / "store"),
                "--output",
                str(tmp_path / name),
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    return run_query


def test_streaming_job_processes_each_file_once(spark, forecourt, tmp_path):
    write_feed_files(
        create_df(
            spark, RAW_LISTINGS, [make_sighting(1, 1, "a"), make_sighting(1, 2, "b")]
        ),
        str(tmp_path / "inbox"),
    )
    for expected_count in (2, 0):
        assert forecourt("stream", "staging", "--inbox", tmp_path / "inbox") == {
            "rows": expected_count
        }


def test_overdue_steps_stream_reads_control_log_from_another_store(
    spark, forecourt, tmp_path
):
    events_dir = tmp_path / "daily" / "run_events"
    ControlLog(spark, str(events_dir.parent)).record(1, "extract", lambda: 0)
    # Simulate a step that started long ago and never finished.
    stuck_event = {
        "log_id": 7,
        "step_name": "load_staging",
        "status": "RUNNING",
        "event_time": "2024-03-01T00:00:00.000",
    }
    (events_dir / "stuck.json").write_text(json.dumps(stuck_event))

    assert forecourt("stream", "overdue-steps", "--inbox", events_dir) == {"rows": 3}
    forecourt("sql", "SELECT * FROM overdue_steps", "--output", tmp_path / "overdue")
    assert values(
        spark.read.parquet(str(tmp_path / "overdue")), "log_id", "step_name"
    ) == [(7, "load_staging")]


def test_backfill_writes_run_report(spark, forecourt, tmp_path):
    history_dir = write_tables(
        tmp_path / "history",
        {RAW_LISTINGS: [make_sighting(1, 1, "a"), make_sighting(4, 1, "b")]},
    )
    forecourt("backfill", "--tables", history_dir, "--output", tmp_path / "runs")
    assert values(
        spark.read.parquet(str(tmp_path / "runs")), "run_id", "fact_rows"
    ) == [(1, 1), (2, 2)]


def test_load_query_rejects_store_as_input(forecourt, report, odd):
    forecourt("adopt", "--tables", odd)
    with pytest.raises(ValueError, match="is a store"):
        report("load_warehouse")


def test_run_requires_exactly_one_input(forecourt):
    for input_args in ([], ["--pages", "a", "--files", "b"]):
        with pytest.raises(SystemExit):
            forecourt("run", *input_args)
