"""Cached metadata about the runs in a store's fact table, which avoids a full table scan on each load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.schemas import FACT
from forecourt.sources.tables import TableStore

_RUNS_METADATA_KEY = "fact_runs"
# Metadata keys for changes since the last mart refresh: whether the fact table was replaced, and which runs changed.
HISTORY_CHANGED_NOTE = "fact_history_changed"
CHANGED_RUNS_NOTE = "changed_runs"


class RunMetadata(NamedTuple):
    """A run's row count and an upper bound on its fact ids."""

    rows: int
    highest_id: int


def get_stored_runs(store: TableStore) -> dict[int, RunMetadata]:
    """Return run metadata keyed by run id. The fact table is scanned only if the metadata is not cached yet."""
    runs = store.note(_RUNS_METADATA_KEY)
    if runs is None:
        runs = (
            store.read(FACT)
            .groupBy("run_id")
            .agg(count("*"), F.max("fact_id"))
            .collect()
        )
        store.set_note(_RUNS_METADATA_KEY, [list(run) for run in runs])
    return {
        run_id: RunMetadata(row_count, highest_id)
        for run_id, row_count, highest_id in runs
    }


def get_max_recorded_run_id(store: TableStore) -> int | None:
    """Return the highest run id in the cached metadata, or None, without scanning or writing anything."""
    return max(
        (run_id for run_id, *_ in store.note(_RUNS_METADATA_KEY) or []), default=None
    )


def get_next_run_id(store: TableStore) -> int:
    """Return the highest stored run id plus one, or 1 if there are no runs."""
    return max(get_stored_runs(store), default=0) + 1


def get_run_row_count(store: TableStore, run_id: int) -> int:
    """Return the number of fact rows in a run, or 0 if the run is not stored."""
    run = get_stored_runs(store).get(run_id)
    return run.rows if run else 0


def get_max_fact_id(store: TableStore, exclude_run_id: int | None = None) -> int:
    """Return the high-water mark for fact ids, optionally excluding a run that is about to be replaced."""
    return max(
        [
            0,
            *(
                run.highest_id
                for run_id, run in get_stored_runs(store).items()
                if run_id != exclude_run_id
            ),
        ]
    )


def record_run(store: TableStore, run_id: int, run: RunMetadata) -> None:
    """Record the metadata of a new or changed run. Call this in the atomic block that writes its rows."""
    runs = get_stored_runs(store)
    store.set_note(
        CHANGED_RUNS_NOTE, sorted({run_id, *store.note(CHANGED_RUNS_NOTE, [])})
    )
    runs[run_id] = run
    store.set_note(
        _RUNS_METADATA_KEY,
        [
            [stored_run_id, *metadata]
            for stored_run_id, metadata in sorted(runs.items())
            if metadata.rows
        ],
    )


def clear_run_metadata(store: TableStore) -> None:
    """Invalidate the cached run metadata. Call this in the atomic block that replaces the whole fact table."""
    store.set_note(_RUNS_METADATA_KEY, None)
    store.set_note(HISTORY_CHANGED_NOTE, True)
