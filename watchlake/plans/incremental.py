"""The incremental load: carry only the batches above the high-water mark through the layers."""

import logging
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from watchlake.functions.dates import utc_now
from watchlake.plans.gold import build_gold, update_gold
from watchlake.plans.marks import (
    high_water_mark,
    save_high_water_mark,
    split_at_high_water_mark,
)
from watchlake.plans.run_log import SKIPPED, LayerRun, RunLog
from watchlake.plans.silver import append_to_silver, build_silver, merge_into_silver
from watchlake.sources.lake import Lake
from watchlake.sources.task_sizes import limit_rows_per_task

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Increment:
    """The archive rows that wait: those stamped after `mark`, up to and including `newest`."""

    mark: str
    newest: str | None
    rows: int


def get_pending_increment(lake: Lake) -> Increment:
    """What the next incremental load will pick up."""
    mark = high_water_mark(lake.marks.read())
    _, new = split_at_high_water_mark(lake.records(), mark)
    newest, rows = new.agg(F.max("_ingestion_ts"), count("*")).first()
    return Increment(mark, newest, rows)


def load_increment(lake: Lake) -> LayerRun:
    """Apply the pending increment, if there is one, and return the outcome.

    The mark moves last, and every step before it can be repeated, so a run that stopped anywhere
    is completed by simply running again. A run without new rows writes nothing at all.
    """
    increment = get_pending_increment(lake)
    log.info("increment: %d rows after %s", increment.rows, increment.mark)
    if not increment.rows:
        return LayerRun(None, utc_now(), "increment", SKIPPED, rows_processed=0)

    with RunLog(lake.run_log).recording("increment") as run:
        update_layers(lake, _append_once(lake, increment))
        save_high_water_mark(lake.marks, increment.newest)
        run.rows_processed = increment.rows
    return run


def update_layers(
    lake: Lake, new_records: DataFrame, *, rewrite_dates: bool = False
) -> None:
    """Bring Silver and Gold up to date with records that have just joined Bronze.

    Their events are appended to Silver, or with `rewrite_dates` merged into its files. Only a lake
    without a complete Silver is built from the whole archive.
    """
    if lake.silver.is_complete():
        add_to_silver = merge_into_silver if rewrite_dates else append_to_silver
        update_gold(lake, add_to_silver(lake.silver, new_records))
    else:
        build_silver(lake)
        build_gold(lake)


def _append_once(lake: Lake, increment: Increment) -> DataFrame:
    """Add the increment to the increments folder and return it from there.

    It goes into a subfolder named after the mark. A restart reads the same mark, so it replaces
    what the stopped run left instead of adding to it.
    """
    _, new = split_at_high_water_mark(lake.records(), increment.mark)
    path = f"{lake.increments.path}/after-{quote(increment.mark, safe='')}"
    part = replace(lake.increments, path=path)
    part.overwrite(new.filter(col("_ingestion_ts") <= increment.newest))
    return limit_rows_per_task(part.read(), path)
