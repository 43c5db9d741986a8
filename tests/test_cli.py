"""End-to-end tests of the lake lifecycle through the CLI."""

from pathlib import Path

import pytest

from tests.made_up import write_landing_csv
from watchlake.catalogue import discover_queries
from watchlake.cli import main
from watchlake.operators.metrics import DAU
from watchlake.session import temporary_settings
from watchlake.warehouse.connect import SETTING_PREFIX
from watchlake.warehouse.definitions import RUNS_TABLE
from watchlake.warehouse.embedded import EmbeddedWarehouse, build_in_memory_url


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test session, with no warehouse, and returns stdout."""
    monkeypatch.delenv("PG_HOST", raising=False)

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(run, lake):
    def generate_files(seed):
        run(
            "generate",
            lake.root,
            "--rows",
            20,
            "--seed",
            seed,
            "--last-day",
            "2025-03-31",
        )

    def count_gold_events():
        return int(
            run("sql", lake.root, "SELECT sum(total_events) FROM gold_dau").split("|")[
                3
            ]
        )

    generate_files(1)
    assert run("refresh", lake.root, "--only", "bronze").count("success") == 1
    assert run("refresh", lake.root, "--start", "silver").count("success") == 2
    generate_files(2)
    assert "success" in run("increment", lake.root, "--ingest")
    assert "skipped" in run("increment", lake.root)
    generate_files(3)
    run("follow", lake.root)
    assert count_gold_events() == 60

    run(
        "rollback",
        lake.root,
        lake.bronze.read().agg({"_ingestion_ts": "max"}).first()[0],
    )
    assert "dates compacted" in run("compact", lake.root)
    assert "rows in quarantine" in run("quarantine", lake.root)
    assert "false" not in run("check", lake.root)
    assert count_gold_events() == 40
    assert "increment" in run("sql", lake.root, "SELECT layer FROM pipeline_runs")

    lake.gold[DAU].append(lake.gold[DAU].read())
    with pytest.raises(SystemExit, match="do not add up"):
        run("check", lake.root)


def test_query_prints_or_saves_results(run, spark, sample_dir, tmp_path):
    assert "avg_watch" in run("query", "weekend_vs_weekday", sample_dir)
    run("query", "peak_usage_hours", sample_dir, "--output", tmp_path / "hours")
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24


def test_validates_and_ingests_files_by_header(run, lake):
    write_landing_csv(
        lake.landing, "good.csv", "u1,play,2025-03-01 10:00:00,tv,EU,1,c1"
    )
    Path(lake.landing, "short.csv").write_text("user_id,region\nu2,EU\n")
    with pytest.raises(SystemExit, match="lack columns"):
        run("headers", lake.root)
    output = run("refresh", lake.root, "--only", "bronze", "--by-header")
    assert "short.csv" in output and "1 rows" in output
    assert output.splitlines()[-1].startswith("total")


def test_warehouse_only_refresh_requires_configured_warehouse(run, lake):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("refresh", lake.root, "--only", "warehouse")


def test_warehouse_failure_is_fatal_only_when_no_other_stage_runs(run, spark, lake):
    def use_warehouse(url):
        return temporary_settings(spark, {f"{SETTING_PREFIX}url": url})

    write_landing_csv(lake.landing, "a.csv", "u1,play,2025-03-01 10:00:00,tv,EU,1,c1")
    with use_warehouse(build_in_memory_url(create=False)):
        assert "failed" in run("refresh", lake.root)
        with pytest.raises(SystemExit, match="could not be loaded"):
            run("refresh", lake.root, "--resume")
    restored_warehouse = EmbeddedWarehouse(spark)
    with use_warehouse(restored_warehouse.settings.url):
        assert "success" in run("refresh", lake.root, "--resume")
    assert (
        restored_warehouse.read(RUNS_TABLE).count() == lake.run_log.read().count() == 6
    )


def test_describe_covers_every_query(run):
    assert len(run("describe").splitlines()) == len(discover_queries())
    assert "half an hour" in run("describe", "user_sessions")
