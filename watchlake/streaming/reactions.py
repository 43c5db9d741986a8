"""Join likes, shares and comments to the plays they follow, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from watchlake.functions.dates import to_epoch_seconds, week_start, weeks_within
from watchlake.functions.events import (
    SESSION_GAP_SECONDS,
    has_title,
    has_user,
    is_play,
    is_reaction,
)
from watchlake.operators.rows import repeat_rows, repartition_for_fanout
from watchlake.schemas import schema_of
from watchlake.sources.ledger import Ledger
from watchlake.sources.parquet_table import ParquetTable, get_partition_values
from watchlake.streaming.job import StreamJob

_SEEN_EVENTS_SCHEMA = schema_of(
    user_id=StringType(),
    content_id=StringType(),
    event_type=StringType(),
    event_ts=TimestampNTZType(),
    week=DateType(),
    batch=LongType(),
)
_PAIRS_SCHEMA = schema_of(
    user_id=StringType(),
    content_id=StringType(),
    play_ts=TimestampNTZType(),
    reaction=StringType(),
    reaction_ts=TimestampNTZType(),
)
_SLOTS_PER_WAIT = 6


def match_reactions(
    left_df: DataFrame, right_df: DataFrame, max_wait: int
) -> DataFrame:
    """Join plays in `left_df` to reactions in `right_df` that follow within `max_wait` seconds.

    The range join is implemented as an equi-join on time buckets: each reaction is exploded into
    the buckets its lookback window overlaps. Duplicate events are aggregated before the join and
    expanded afterwards, so a join key has at most one row per second and event type, even for
    very active users.
    """

    def aggregate_duplicates(events_df: DataFrame, count_col: str) -> DataFrame:
        grouped = events_df.groupBy("user_id", "content_id", "event_type", "event_ts")
        counts_df = grouped.agg(count("*").alias(count_col))
        return counts_df.withColumn("second", to_epoch_seconds("event_ts"))

    bucket_size = max_wait // _SLOTS_PER_WAIT + 1
    buckets_sql = f"sequence(floor((second - {max_wait}) / {bucket_size}), floor(second / {bucket_size}))"
    plays_df = aggregate_duplicates(left_df.filter(is_play()), "plays").selectExpr(
        "user_id",
        "content_id",
        f"floor(second / {bucket_size}) AS slot",
        "event_ts AS play_ts",
        "plays",
    )
    reactions_df = aggregate_duplicates(
        right_df.filter(is_reaction()), "reactions"
    ).selectExpr(
        "user_id",
        "content_id",
        f"explode({buckets_sql}) AS slot",
        "event_type AS reaction",
        "event_ts AS reaction_ts",
        "reactions",
    )
    join_keys = ["user_id", "content_id", "slot"]
    pairs_df = (
        repartition_for_fanout(plays_df, *join_keys)
        .join(repartition_for_fanout(reactions_df, *join_keys), join_keys)
        .filter(
            f"reaction_ts BETWEEN play_ts AND play_ts + INTERVAL {max_wait} SECONDS"
        )
    )
    return repeat_rows(pairs_df, expr("plays * reactions")).select(*_PAIRS_SCHEMA.names)


class PlayReactions(StreamJob):
    """Writes each (play, reaction) pair in the micro-batch where its second event arrives.

    Without a watermark, a stream-stream join would keep every play in the state store indefinitely.
    Instead, events are partitioned by week, and each batch reads only the weeks near its events.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, max_wait: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, base_path)
        self._max_wait = max_wait
        self._seen = ParquetTable(
            spark, f"{base_path}/seen", _SEEN_EVENTS_SCHEMA, "week"
        )
        self._pairs = Ledger(spark, f"{base_path}/pairs", _PAIRS_SCHEMA)

    def read(self) -> DataFrame:
        """Return all pairs matched so far."""
        return self._pairs.read()

    def match_batch(self, events_df: DataFrame, batch_id: int) -> None:
        """Store a batch's plays and reactions, then write the newly matched pairs."""
        filtered_df = events_df.filter(
            has_user() & has_title() & (is_play() | is_reaction())
        )
        self._file(filtered_df, batch_id)
        weeks = get_partition_values(
            filtered_df, explode(weeks_within("event_ts", self._max_wait))
        )
        candidates_df = self._seen.read_partitions(weeks)
        is_new = col("batch") == batch_id
        new_df = candidates_df.filter(is_new)
        old_df = candidates_df.filter(~is_new)
        new_play_pairs_df = match_reactions(new_df, candidates_df, self._max_wait)
        old_play_pairs_df = match_reactions(old_df, new_df, self._max_wait)
        self._pairs.entry(batch_id).overwrite(
            new_play_pairs_df.unionByName(old_play_pairs_df)
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.match_batch)

    def _file(self, events_df: DataFrame, batch_id: int) -> None:
        """Write events partitioned by week and batch. Dynamic overwrite makes retries idempotent."""
        partition_cols = {
            "week": week_start(to_date("event_ts")),
            "batch": lit(batch_id),
        }
        df = (
            events_df.withColumns(partition_cols)
            .select(*_SEEN_EVENTS_SCHEMA.names)
            .hint("rebalance", "week")
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._seen.path, "overwrite", list(partition_cols))
