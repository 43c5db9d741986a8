"""Test that streaming results are unaffected by micro-batch boundaries and batch retries."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, list_parquet_files, collect_sorted_rows
from tests.made_up import make_event, create_events_df
from watchlake.schemas import EVENTS_SCHEMA
from watchlake.sources.inputs import read_archive, read_events
from watchlake.sql_files import load_sql
from watchlake.streaming.aggregates import (
    ContentLeaderboard,
    RegionWindows,
    UserLatestState,
)
from watchlake.streaming.daily_users import DailyActiveUsers
from watchlake.streaming.layers import SilverCleaner
from watchlake.streaming.reactions import PlayReactions
from watchlake.streaming.replay import replay
from watchlake.streaming.routing import LateEventRouter
from watchlake.streaming.sessions import UserSessions


def _replay_with_crashes(df, job, monkeypatch):
    """Replay in four micro-batches, simulating a crash between each run's last write and its commit."""
    original_catch_up = job.catch_up

    def catch_up_and_delete_last_commit(*args):
        original_catch_up(*args)
        commits_dir = Path(job.folder, "progress", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()

    monkeypatch.setattr(job, "catch_up", catch_up_and_delete_last_commit)
    replay(df, job, batches=4, runs=3)
    assert len(list(Path(job.folder, "progress", "offsets").glob("[0-9]*"))) == 4


@pytest.mark.parametrize(
    ("job_type", "package", "statement"),
    [
        (DailyActiveUsers, "plans", "gold_dau"),
        (ContentLeaderboard, "streaming", "stream_content_leaderboard"),
        (RegionWindows, "streaming", "stream_region_windows"),
        (UserLatestState, "streaming", "stream_user_latest_state"),
        (UserSessions, "streaming", "stream_user_sessions"),
        (PlayReactions, "streaming", "stream_play_reactions"),
    ],
)
def test_retried_batches_are_counted_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, package, statement
):
    job = job_type(spark, str(tmp_path))
    _replay_with_crashes(read_events(spark, awkward_dir), job, monkeypatch)
    assert_matches_sql(job.read(), load_sql(package, statement), awkward_dir)


def test_silver_cleaner_is_idempotent_on_batch_retry(
    spark, awkward_dir, lake, monkeypatch
):
    job = SilverCleaner(lake)
    _replay_with_crashes(read_archive(spark, awkward_dir), job, monkeypatch)
    assert_matches_sql(job.read(), load_sql("plans", "silver_build"), awkward_dir)


def test_retried_batches_are_routed_exactly_once_and_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    bronze_df = read_archive(spark, awkward_dir)
    job = LateEventRouter(spark, str(tmp_path))
    _replay_with_crashes(bronze_df, job, monkeypatch)
    assert collect_sorted_rows(job.read().drop("route")) == collect_sorted_rows(
        bronze_df
    )
    partition_dirs = {path.parent.name for path in list_parquet_files(job.folder)}
    assert partition_dirs == {
        f"route={route}" for route in ("on_time", "late", "future", "unreadable")
    }


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    timestamps = ["2025-01-05 23:30:00", "2025-01-06 00:30:00", "2025-02-01 12:00:00"]
    job.merge_batch(
        create_events_df(spark, [make_event("u1", ts) for ts in timestamps]), 0
    )
    assert job.read().count() == 3
    untouched_files = list_parquet_files(tmp_path / "sessions" / "week=2025-01-27")

    job.merge_batch(
        create_events_df(spark, [make_event("u1", "2025-01-06 00:00:00")]), 1
    )
    first, second, third = map(datetime.fromisoformat, timestamps)
    assert collect_sorted_rows(job.read()) == [
        ("u1", first, second, 3, 30.0),
        ("u1", third, third, 1, 10.0),
    ]
    assert untouched_files and untouched_files <= list_parquet_files(tmp_path)


def test_batch_writes_only_updated_users_until_compaction(spark, tmp_path):
    job = UserLatestState(spark, str(tmp_path / "job"))
    source_path = str(tmp_path / "feed")
    job.batches_per_compaction = 3
    stored_row_counts = []
    for users in (["u1", "u2", "u3"], ["u1"], ["u1"]):
        batch_df = create_events_df(
            spark, [make_event(user, "2025-01-05") for user in users]
        )
        batch_df.write.mode("append").parquet(source_path)
        job.catch_up(spark.readStream.schema(EVENTS_SCHEMA).parquet(source_path), 1)
        stored_row_counts.append(spark.read.parquet(f"{job.folder}/table").count())
    assert stored_row_counts == [3, 4, 3]
    assert collect_sorted_rows(job.read().select("user_id", "events")) == [
        ("u1", 3),
        ("u2", 1),
        ("u3", 1),
    ]


def test_starting_job_leaves_spark_conf_unchanged(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    replay(
        read_events(spark, awkward_dir), ContentLeaderboard(spark, str(tmp_path)), 1, 1
    )
    assert spark.conf.getAll == original_conf
    assert list(tmp_path.rglob("*.changelog"))
