"""The streaming jobs, exposed as queries over a data folder.

Each query replays a table through its job, stopping and restarting midway, and returns the job's
final output.
"""

from pyspark.sql import DataFrame, SparkSession

from watchlake.sources.csv_files import (
    restore_files,
    list_restored_files,
    stream_landing_files,
)
from watchlake.sources.deliveries import deliver, split_evenly
from watchlake.sources.inputs import read_archive, read_events, read_landing_lines
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import create_scratch_folder
from watchlake.streaming.aggregates import (
    ContentLeaderboard,
    RegionWindows,
    UserLatestState,
)
from watchlake.streaming.daily_users import DailyActiveUsers
from watchlake.streaming.job import StreamJob
from watchlake.streaming.layers import FileRefresh, SilverCleaner
from watchlake.streaming.reactions import PlayReactions
from watchlake.streaming.replay import replay
from watchlake.streaming.routing import LateEventRouter
from watchlake.streaming.sessions import UserSessions


def incremental_file_refresh(
    spark: SparkSession, data_dir: str, drops: int = 3
) -> DataFrame:
    """Deliver the CSV files in batches, refreshing the lake after each and once more at the end.

    Each run ingests only new files. The result matches that of `full_refresh`.
    """
    lake = Lake.at(
        spark,
        create_scratch_folder(spark, "lake"),
        landing=create_scratch_folder(spark, "landing"),
    )
    staging_folder = f"{create_scratch_folder(spark, 'undelivered')}/files"
    restore_files(read_landing_lines(spark, data_dir), staging_folder)
    job = FileRefresh(lake)
    for file_batch in [
        *split_evenly(list_restored_files(spark, staging_folder), drops),
        [],
    ]:
        deliver(spark, staging_folder, file_batch, lake.landing)
        job.catch_up(stream_landing_files(spark, lake.landing))
    return job.read()


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver by cleaning the archive as a stream.

    The events match those of `silver_build`, however late a duplicate arrives.
    """
    job = SilverCleaner(Lake.in_scratch(spark))
    replay(read_archive(spark, data_dir), job)
    return job.read()


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows that were on time, late, future-dated or without a valid timestamp.

    A row is late if its batch arrived more than 72 hours after the event.
    """
    job = LateEventRouter(spark, create_scratch_folder(spark, "stream"))
    replay(read_archive(spark, data_dir), job)
    return job.summary()


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily user and event counts, updated as late events arrive."""
    return _replay_and_read(spark, data_dir, DailyActiveUsers)


def stream_content_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by watch time.

    The leaderboard is overwritten after each batch, using totals over the whole stream.
    """
    return _replay_and_read(spark, data_dir, ContentLeaderboard)


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional activity over sliding one-hour windows.

    The windows slide every 15 minutes, so each event falls into four of them.
    """
    return _replay_and_read(spark, data_dir, RegionWindows)


def stream_user_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, type, device and region of each user's latest event.

    Events are ordered by event time, so a late event never overwrites a newer one.
    """
    return _replay_and_read(spark, data_dir, UserLatestState)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, including late arrivals.

    A late event may extend a session or merge two sessions into one.
    """
    return _replay_and_read(spark, data_dir, UserSessions)


def stream_play_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the reactions that followed them within 30 minutes.

    The join keys are user and title. Each pair is written once, regardless of arrival order.
    """
    return _replay_and_read(spark, data_dir, PlayReactions)


def _replay_and_read(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    replay(read_events(spark, data_dir), job)
    return job.read()
