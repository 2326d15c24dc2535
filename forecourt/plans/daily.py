"""The restartable daily pipeline, which runs its steps in order and records them in the control log.

Each step publishes its tables atomically and is idempotent, so a retry never duplicates data in the
warehouse. Restarting with the same run id therefore resumes from the first step that is not logged
as successful.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame

from forecourt.plans.extract import extract_to_raw_store
from forecourt.plans.marts import update_marts
from forecourt.plans.raw_layer import get_raw_store_path
from forecourt.plans.runs import get_next_run_id, get_run_row_count
from forecourt.plans.staging import Files, archive_files, load_sightings
from forecourt.plans.warehouse import load_warehouse
from forecourt.schemas import FILE_ORDER, PAGE_ORDER
from forecourt.sources.control_log import ControlLog
from forecourt.sources.markup import SiteLayout
from forecourt.sources.raw_csv import read_raw_csv
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import TableStore

log = logging.getLogger(__name__)


def get_unused_run_id(store: TableStore) -> int:
    """Return a run id higher than any in the fact table or control log, so no step is skipped as already completed."""
    return max(
        get_next_run_id(store), ControlLog(store.spark, store.root).highest_run_id() + 1
    )


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run against a store. Both entry points return the record count of each executed step."""

    store: TableStore
    run_id: int
    run_time: datetime
    log_file: str = ""

    def from_pages(
        self, pages: DataFrame, layout: SiteLayout = SiteLayout()
    ) -> dict[str, int]:
        """Run the pipeline from stored pages through to the marts."""
        store = self.store
        raw_store_path = get_raw_store_path(store.root)
        days_metadata_key = f"days_extracted_by_run_{self.run_id}"

        def extract() -> int:
            stats = extract_to_raw_store(pages, raw_store_path, layout)
            store.set_note(days_metadata_key, [day.isoformat() for day in stats.days])
            return stats.rows

        def load_staging() -> int:
            raw_df = read_raw_csv(
                store.spark, raw_store_path, PAGE_ORDER, store.note(days_metadata_key)
            )
            return load_sightings(store, raw_df, self.run_time, PAGE_ORDER).loaded

        return self._run({"extract": extract, "load_staging": load_staging})

    def from_files(self, files: Files) -> dict[str, int]:
        """Run the pipeline from delivered CSV files through to the marts, archiving their records as raw history."""

        def load_staging() -> int:
            return load_sightings(
                self.store, archive_files(self.store, files), self.run_time, FILE_ORDER
            ).loaded

        return self._run({"load_staging": load_staging})

    def _load_warehouse(self) -> int:
        load_warehouse(self.store, self.run_id, self.run_time)
        return get_run_row_count(self.store, self.run_id)

    def _refresh_marts(self) -> int:
        return sum(update_marts(self.store, self.run_time).values())

    def _run(self, ingestion_steps: dict[str, Callable[[], int]]) -> dict[str, int]:
        steps = {
            **ingestion_steps,
            "load_warehouse": self._load_warehouse,
            "refresh_marts": self._refresh_marts,
        }
        control_log = ControlLog(
            self.store.spark, self.store.root, log_file=self.log_file
        )
        finished_steps = control_log.finished_steps(self.run_id)
        if finished_steps:
            log.info(
                "run %d has already finished %s", self.run_id, sorted(finished_steps)
            )
        record_counts = {}
        for step_name in dropwhile(finished_steps.__contains__, steps):
            with scratch_scope(self.store.spark):
                record_counts[step_name] = control_log.record(
                    self.run_id, step_name, steps[step_name]
                )
        return record_counts
