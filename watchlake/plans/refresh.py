"""Full refresh pipeline: landing directory to Bronze, Silver, Gold and the warehouse."""

from collections.abc import Callable, Collection

from pyspark.sql.functions import col

from watchlake.functions.dates import utc_now
from watchlake.plans.bronze import ingest_bronze
from watchlake.plans.gold import build_gold
from watchlake.plans.marks import get_latest_ingestion_ts, save_high_water_mark
from watchlake.plans.run_log import SUCCESS, LayerRun, RunLog
from watchlake.plans.silver import build_silver
from watchlake.sources.files import FileSystemClient
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import get_partition_values
from watchlake.warehouse.definitions import Warehouse
from watchlake.warehouse.load import load_warehouse

LAYERS = ("bronze", "silver", "gold", "warehouse")


def refresh(
    lake: Lake,
    warehouse: Warehouse | None,
    layers: Collection[str] = LAYERS,
    ingestion_ts: str | None = None,
    ingest: Callable[[Lake, str], int] = ingest_bronze,
) -> list[LayerRun]:
    """Rebuild the given layers in order, each from its stored upstream layer, and log each run.

    Failures abort the run and propagate to the caller. Warehouse failures are only logged, since
    dashboards can read the Gold files in the meantime. Without a warehouse, the run ends at Gold.
    Rebuilding both Silver and Gold also advances the high-water mark, as nothing is left to load
    incrementally. `ingest` is the Bronze ingestion job.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
    ingestion_ts = ingestion_ts or utc_now().isoformat()
    builders: dict[str, Callable[[], int]] = {
        "bronze": lambda: ingest(lake, ingestion_ts),
        "silver": lambda: build_silver(lake).silver_rows,
        "gold": lambda: sum(build_gold(lake).values()),
    }
    run_log = RunLog(lake.run_log)
    planned_layers = [
        layer for layer in layers if layer != "warehouse" or warehouse is not None
    ]
    FileSystemClient(lake.spark).write_text(
        _plan_path(lake), " ".join([str(run_log.first_id), *planned_layers])
    )
    for layer, build in builders.items():
        if layer in layers:
            with run_log.recording(layer) as run:
                run.rows_processed = build()
    if "silver" in layers and "gold" in layers:
        if latest_ts := (
            ingestion_ts
            if "bronze" in layers
            else get_latest_ingestion_ts(lake.bronze.read())
        ):
            save_high_water_mark(lake.marks, latest_ts)
    if "warehouse" in planned_layers:
        with run_log.recording("warehouse", fatal=False) as run:
            run.rows_processed = sum(load_warehouse(lake, warehouse).values())
    return run_log.runs


def layers_from(start_layer: str) -> tuple[str, ...]:
    """Return `start_layer` and all downstream layers."""
    return LAYERS[LAYERS.index(start_layer) :]


def resume(
    lake: Lake,
    warehouse: Warehouse | None,
    ingest: Callable[[Lake, str], int] = ingest_bronze,
) -> list[LayerRun]:
    """Resume the last refresh from its first incomplete layer, if there is one.

    A refresh saves its plan before it starts, so it can be resumed even if it was killed before
    logging a failure.
    """
    plan = FileSystemClient(lake.spark).read_text(_plan_path(lake)).split()
    if not plan:
        return []
    first_run_id, *planned_layers = plan
    runs = lake.run_log.read().filter(col("run_id") >= int(first_run_id))
    pending_layers = set(planned_layers) - set(
        get_partition_values(runs.filter(col("status") == SUCCESS), "layer")
    )
    if not pending_layers:
        return []
    return refresh(
        lake,
        warehouse,
        layers_from(min(pending_layers, key=LAYERS.index)),
        ingest=ingest,
    )


def _plan_path(lake: Lake) -> str:
    """Return the path of the file storing the last refresh's first `run_id` and planned layers."""
    return f"{lake.root}/refresh_plan"
