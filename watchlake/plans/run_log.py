"""Pipeline run log with one row per layer run, whether it succeeded or failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import functions as F

from watchlake.functions.dates import utc_now
from watchlake.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass
class LayerRun:
    """A run log entry. `run_id` is None if the run was not logged."""

    run_id: int | None
    run_timestamp: datetime
    layer: str
    status: str
    rows_processed: int | None = None
    duration_sec: float | None = None
    notes: str | None = None


class RunLog:
    """Appends to a lake's run log, assigning sequential IDs after the maximum stored `run_id`."""

    def __init__(self, table: ParquetTable) -> None:
        self._table = table
        self.first_id = (table.read().agg(F.max("run_id")).first()[0] or 0) + 1
        self.runs: list[LayerRun] = []

    @contextmanager
    def recording(self, layer: str, *, fatal: bool = True) -> Iterator[LayerRun]:
        """Time the block and log its outcome. Exceptions are logged, and re-raised if `fatal`."""
        run = LayerRun(self.first_id + len(self.runs), utc_now(), layer, status=FAILED)
        self.runs.append(run)
        start_time = time.monotonic()
        try:
            yield run
            run.status = SUCCESS
        except Exception as error:
            run.notes = _summarise_error(error)
            log.error("%s failed: %s", layer, run.notes)
            if fatal:
                raise
        finally:
            run.duration_sec = time.monotonic() - start_time
            self._table.append_record(**asdict(run))


def _summarise_error(error: BaseException) -> str:
    """Return the error type and message, without the JVM stack trace that Spark attaches."""
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
