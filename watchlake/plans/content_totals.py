"""Exact all-time title metrics, maintained incrementally without re-aggregating old plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StringType

from watchlake.functions.events import has_user, is_play
from watchlake.operators.cleaning import clean, without_known
from watchlake.operators.metrics import WATCH_TIME_PER_CONTENT
from watchlake.operators.rows import broadcast_if_small, join_null_safe, union_all
from watchlake.plans.silver import get_affected_dates
from watchlake.schemas import SILVER_SCHEMA, schema_of
from watchlake.sources.ledger import Ledger

_VIEWERS_SCHEMA = schema_of(content_id=StringType(), user_id=StringType())


class ContentTotals:
    """Stored totals per title, with the plays and the viewers that they already include.

    Each merge writes a new version of all three. The totals are written last and commit the
    version, so an interrupted merge can safely be retried.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._plays = Ledger(
            spark, f"{base_path}/plays", SILVER_SCHEMA, "activity_date"
        )
        self._viewers = Ledger(spark, f"{base_path}/viewers", _VIEWERS_SCHEMA)
        self._totals = Ledger(
            spark, f"{base_path}/totals", WATCH_TIME_PER_CONTENT.schema
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals, unaffected by later merges."""
        return self._totals.entry(self._version()).read()

    def merge(self, records: DataFrame) -> int:
        """Merge the plays in raw `records` into the totals and return the number of new plays."""
        version = self._version() + 1
        incoming = records.filter(is_play())
        existing = self._plays.read(
            before=version, partitions=get_affected_dates(incoming)
        )
        rows_added = self._plays.entry(version).overwrite(
            without_known(clean(incoming), existing)
        )
        if rows_added:
            plays = self._plays.entry(version).read()
            viewers = self._add_viewers(plays, version)
            self._totals.entry(version).overwrite(
                _add_to_totals(self.read(), plays, viewers)
            )
        return rows_added

    def _version(self) -> int:
        """Return the latest version. Versions start at 1; 0 is never written and reads as empty."""
        return self._totals.latest() or 0

    def _add_viewers(self, plays: DataFrame, version: int) -> DataFrame:
        """Store and return the (title, user) pairs first seen in `plays`.

        Stored pairs are scanned without a shuffle, unless the new ones are too many to broadcast.
        """
        pairs = plays.filter(has_user()).select(*_VIEWERS_SCHEMA.names).distinct()
        stored = self._viewers.read(before=version)
        matched = join_null_safe(
            stored, broadcast_if_small(pairs), _VIEWERS_SCHEMA.names, "left_semi"
        )
        entry = self._viewers.entry(version)
        entry.overwrite(
            join_null_safe(pairs, matched, _VIEWERS_SCHEMA.names, "left_anti")
        )
        return entry.read()


def compute_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `after` totals with each title's increase in plays and viewers since `before`."""
    baseline = before.selectExpr(
        "content_id", "play_count AS plays", "unique_viewers AS viewers"
    )
    return join_null_safe(after, baseline, ["content_id"], "left").selectExpr(
        *after.columns,
        "play_count - coalesce(plays, 0) AS added_plays",
        "unique_viewers - coalesce(viewers, 0) AS added_viewers",
    )


def _add_to_totals(
    totals: DataFrame, plays: DataFrame, viewers: DataFrame
) -> DataFrame:
    contributions = [
        totals,
        plays.selectExpr(
            "content_id", "watch_time AS total_watch_time", "1L AS play_count"
        ),
        viewers.selectExpr("content_id", "1L AS unique_viewers"),
    ]
    return (
        union_all(contributions)
        .groupBy("content_id")
        .agg(
            F.sum("total_watch_time").alias("total_watch_time"),
            F.sum("play_count").alias("play_count"),
            zeroifnull(F.sum("unique_viewers")).alias("unique_viewers"),
        )
        .withColumn("avg_watch_time", col("total_watch_time") / col("play_count"))
    )
