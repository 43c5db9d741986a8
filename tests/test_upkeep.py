"""Tests for header-based ingestion, quarantine replay, erasure, star schema and region history."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import (
    assert_same_rows,
    connect,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.made_up import (
    create_bronze_df,
    write_landing_csv,
    make_event,
    create_events_df,
    make_bronze_record,
)
from watchlake.operators.metrics import DAU, DEVICE_DISTRIBUTION, METRICS, stack_metrics
from watchlake.plans import repair
from watchlake.plans.erasure import ErasureReport, find_dormant_accounts, erase_accounts
from watchlake.plans.incremental import load_increment
from watchlake.plans.intake import ingest_by_header
from watchlake.plans.queries import star_schema_load
from watchlake.plans.region_history import RegionHistory
from watchlake.plans.repair import replay_quarantine
from watchlake.plans.star_schema import DIMENSIONS, StarSchema
from watchlake.quality.records import find_rejected_rows
from watchlake.schemas import RAW_FIELDS

EARLY = "2025-04-01T02:00:00"
LATE = "2025-04-03T02:00:00"
NOON = "2025-03-01 12:00:00"


def _build_lake(lake, records):
    lake.bronze.append(create_bronze_df(lake.spark, records))
    load_increment(lake)
    lake.quarantine.overwrite(find_rejected_rows(lake.records()))


def test_ingest_matches_columns_by_name_and_quarantines_files_missing_columns(lake):
    write_landing_csv(lake.landing, "usual.csv", "u1,play,t1,tv,EU,1,c1")
    Path(lake.landing, "other.csv").write_text(
        'App Version,CONTENT_ID,watch_time,device,region,timestamp,"event_type",user_id\n'
        '7.2,c2,2,"a,b",NA,t2,stop\n'
    )
    Path(lake.landing, "short.csv").write_text(
        ",".join(RAW_FIELDS[:-1]) + "\nu3,play,t3,tv,EU,3\n"
    )

    result = ingest_by_header(lake)
    assert (result.rows, result.held_files) == (2, 1)
    assert collect_sorted_rows(
        result.bronze.read().select(*RAW_FIELDS, "app_version")
    ) == [
        ("u1", "play", "t1", "tv", "EU", "1", "c1", None),
        (None, "stop", "t2", "a,b", "NA", "2", "c2", "7.2"),
    ]
    [(path, missing_columns)] = lake.held_files.read().collect()
    assert path.endswith("short.csv") and missing_columns == ["content_id"]


def test_replay_loads_repaired_records_once_and_leaves_others_quarantined(lake):
    unrepairable = ["soon", f"{NOON}ZZ", f"{NOON}."]
    _build_lake(
        lake,
        [
            make_bronze_record("u1", ts, EARLY)
            for ts in (NOON, f"{NOON}Z", *unrepairable)
        ]
        + [
            make_bronze_record("u2", f" {NOON}.99Z ", EARLY),
            make_bronze_record("u2", f"{NOON}.5", LATE),
        ]
        + [make_bronze_record("u3", f"{NOON} ", EARLY, watch_time="-1")],
    )
    assert [replay_quarantine(lake) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(lake.gold[DAU].read()) == [(date(2025, 3, 1), 2, 2)]
    quarantined = {row.timestamp for row in lake.quarantine.read().collect()}
    assert quarantined == {*unrepairable, f"{NOON}Z", f"{NOON}.5", f"{NOON} "}


@pytest.mark.parametrize(("repaired_days", "user_parts"), [("1", 2), ("125", 1)])
def test_replay_prunes_dedup_candidates_and_matches_full_gold_rebuild(
    lake, monkeypatch, repaired_days, user_parts
):
    valid = [
        make_bronze_record(user, f"2025-03-0{day} 12:00:00", EARLY)
        for user in "ab"
        for day in "1234"
    ]
    repairable = [
        make_bronze_record("c", f"2025-03-0{day} 12:00:00Z", EARLY)
        for day in repaired_days
    ]
    single_visit = make_bronze_record(
        "d", "2025-03-04 12:00:00", EARLY, content_id=None
    )
    _build_lake(
        lake,
        [*valid, *repairable, single_visit, make_bronze_record("a", f"{NOON}Z", EARLY)],
    )
    candidate_counts = []
    original_without_known = repair.without_known

    def without_known_spy(events, known):
        candidate_counts.append(known.count())
        return original_without_known(events, known)

    monkeypatch.setattr(repair, "without_known", without_known_spy)
    assert replay_quarantine(lake) == len(repairable)
    assert candidate_counts == [1]
    assert (
        sum(partition.startswith("users-") for partition in lake.tallies.partitions())
        == user_parts
    )
    rebuilt = stack_metrics(
        {metric: metric.compute(lake.events()) for metric in METRICS}
    )
    assert_same_rows(
        collect_sorted_rows(stack_metrics(lake.metrics())), collect_sorted_rows(rebuilt)
    )


def test_erasure_removes_account_from_all_lake_files(lake):
    _build_lake(
        lake,
        [
            make_bronze_record(user, NOON, EARLY, device="tv")
            for user in ("gone", " GONE", "gone")
        ]
        + [
            make_bronze_record("gone", "never", EARLY),
            make_bronze_record(None, NOON, EARLY),
            make_bronze_record("Back", NOON, EARLY),
        ]
        + [make_bronze_record("back ", "2025-03-02 12:00:00", LATE)],
    )
    unaffected_files = list_parquet_files(
        f"{lake.silver.path}/activity_date=2025-03-02"
    )
    for expected in (ErasureReport(1, 4, 2), ErasureReport(0, 0, 0)):
        assert (
            erase_accounts(
                lake, find_dormant_accounts(lake.bronze.read(), "2025-04-02")
            )
            == expected
        )

    assert collect_sorted_rows(lake.gold[DEVICE_DISTRIBUTION].read()) == [
        ("mobile", 3, 2, 30.0, 10.0)
    ]
    assert unaffected_files <= list_parquet_files(lake.silver.path)
    for path in list_parquet_files(lake.root):
        assert "gone" not in str(pq.ParquetFile(path).read().to_pylist()).lower(), path


def test_dormant_account_lookup_ignores_ascii_case_only_and_avoids_sort(spark, capsys):
    batch_by_user = {
        " Ab": EARLY,
        "aB ": LATE,
        "Cd": EARLY,
        "Éa": EARLY,
        "éA": LATE,
        "éa": EARLY,
    }
    bronze_df = create_bronze_df(
        spark,
        [
            make_bronze_record(user, NOON, batch)
            for user, batch in batch_by_user.items()
        ],
    )
    dormant_df = find_dormant_accounts(bronze_df, "2025-04-02")
    assert {row.account for row in dormant_df.collect()} == {"cd", "Éa"}
    dormant_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_surrogate_keys_are_stable_across_new_members_and_reloads(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    star.load(create_events_df(spark, [make_event("m", "2025-01-01")]))
    new_events = create_events_df(
        spark, [make_event(user, "2025-01-02") for user in (None, "a", "m", "m")]
    )
    assert [star.load(new_events) for _ in range(2)] == [3, 3]
    assert_same_rows(
        collect_sorted_rows(star.read().select("user_id", "user_key", "total_events")),
        [("m", 1, 1), ("m", 1, 2), (None, 2, 1), ("a", 3, 1)],
    )


def test_fact_table_aggregates_events_by_date_and_dimensions(spark, awkward_dir):
    facts = star_schema_load(spark, awkward_dir).collect()
    statement = """SELECT activity_date, user_id, content_id, device, region, count(*),
                          count(*) FILTER (event_type = 'play'), sum(watch_time)
                   FROM activity_history GROUP BY ALL"""
    with connect(awkward_dir) as connection:
        assert_same_rows(
            (row[:5] + row[9:] for row in facts), connection.sql(statement).fetchall()
        )
    for natural_key, surrogate_key in DIMENSIONS.items():
        key_pairs = {(row[natural_key], row[surrogate_key]) for row in facts}
        assert sorted(key for _, key in key_pairs) == list(
            range(1, len(dict(key_pairs)) + 1)
        )


def test_late_events_split_and_merge_scd2_versions(spark, lake):
    def make_record(user, day, region, second=0):
        return make_bronze_record(
            user, f"2025-03-0{day} 12:00:0{second}", EARLY, region=region
        )

    history = RegionHistory(lake.silver, f"{lake.root}/history")
    initial_records = [
        make_record("split", 1, "EU"),
        make_record("split", 5, "EU"),
        make_record("idle", 1, "NA"),
        make_record("idle", 1, "EU"),
    ]
    history.take_in(
        create_bronze_df(
            spark,
            [
                *initial_records,
                make_record("merged", 1, "NA"),
                make_record("merged", 2, "EU"),
            ],
        )
    )
    late_records = [
        make_record("split", 3, "NA"),
        make_record("merged", 2, "NA", 1),
        make_record("merged", 2, "NA", 2),
    ]
    for _ in range(2):
        history.take_in(create_bronze_df(spark, late_records))
    march_1, march_3, march_5 = (date(2025, 3, day) for day in (1, 3, 5))
    assert collect_sorted_rows(history.read()) == [
        ("idle", 1, "EU", march_1, None, 1),
        ("merged", 1, "NA", march_1, None, 2),
        ("split", 1, "EU", march_1, march_3, 1),
        ("split", 2, "NA", march_3, march_5, 1),
        ("split", 3, "EU", march_5, None, 1),
    ]
