"""Synthetic raw records with realistic data quality issues, for demos and load tests.

Every random value is a hash of the seed and the row ID. The same seed therefore produces the same
records, regardless of partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    floor,
    format_string,
    least,
    lit,
    log1p,
    unix_date,
    when,
)

from watchlake.functions.dates import DAY_SECONDS, from_epoch_seconds, utc_now
from watchlake.functions.numbers import uniform_hash
from watchlake.functions.parsing import format_timestamp

# Frequency of each event type and each timestamp format, in percent.
EVENT_WEIGHTS = {
    "play": 35,
    "pause": 10,
    "stop": 15,
    "skip": 8,
    "search": 7,
    "like": 8,
    "share": 5,
    "comment": 4,
    "login": 5,
    "logout": 3,
}
FORMAT_WEIGHTS = {"standard": 80, "day_first": 10, "iso": 5, "month_first": 5}

# Devices and regions are sampled uniformly.
DEVICES = ("mobile", "desktop", "tablet", "smart_tv")
REGIONS = ("NA", "EU", "APAC", "LATAM", "MEA")


@dataclass(frozen=True)
class SyntheticFeed:
    """A synthetic data generator with a configurable size and rate of each data quality issue."""

    rows: int = 2_000_000
    seed: int = 0
    users: int = 50_000
    titles: int = 500
    days: int = 90
    last_day: date | None = None
    mean_watch_seconds: float = 300
    max_watch_seconds: float = 7_200
    missing_watch_time: float = 0.02
    missing_device: float = 0.01
    missing_region: float = 0.005
    negative_watch_time: float = 0.005
    duplicates: float = 0.01

    def records(self, spark: SparkSession) -> DataFrame:
        """Generate `rows` raw records through `last_day` (default: yesterday), plus duplicates."""
        ids_df = spark.range(self.rows)
        duplicates_df = ids_df.filter(self._draw("duplicate") < self.duplicates)
        return ids_df.unionByName(duplicates_df).select(
            format_string("user_%06d", self._number("user", self.users)).alias(
                "user_id"
            ),
            self._weighted("event", EVENT_WEIGHTS, lit).alias("event_type"),
            self._timestamp().alias("timestamp"),
            self._category("device", DEVICES, self.missing_device),
            self._category("region", REGIONS, self.missing_region),
            self._watch_time().alias("watch_time"),
            format_string("content_%04d", self._number("title", self.titles)).alias(
                "content_id"
            ),
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Append the records to a landing folder as CSV files."""
        self.records(spark).write.csv(folder, mode="append", header=True)

    def _draw(self, salt: str) -> Column:
        """Sample uniformly from [0, 1). Different salts give independent samples."""
        return uniform_hash(self.seed, lit(salt), "id")

    def _number(self, salt: str, max_value: int) -> Column:
        """Sample an integer from 1 to `max_value`, inclusive."""
        return floor(self._draw(salt) * max_value) + 1

    def _weighted(
        self, salt: str, weights: Mapping[str, int], to_column: Callable[[str], Column]
    ) -> Column:
        """Sample a key in proportion to its weight and map it through `to_column`."""
        sample = self._number(salt, sum(weights.values()))
        bounds = zip(weights, accumulate(weights.values()), strict=True)
        return coalesce(
            *(when(sample <= bound, to_column(name)) for name, bound in bounds)
        )

    def _category(self, name: str, values: Sequence[str], null_rate: float) -> Column:
        value = element_at(
            lit(list(values)), self._number(name, len(values)).cast("int")
        )
        return when(self._draw(f"missing {name}") >= null_rate, value).alias(name)

    def _timestamp(self) -> Column:
        last_day = self.last_day or utc_now().date() - timedelta(1)
        end_epoch = (unix_date(lit(last_day)).cast("long") + 1) * DAY_SECONDS
        event_ts = from_epoch_seconds(
            end_epoch - self._number("moment", self.days * DAY_SECONDS)
        )
        return self._weighted(
            "format", FORMAT_WEIGHTS, lambda fmt: format_timestamp(event_ts, fmt)
        )

    def _watch_time(self) -> Column:
        sample = self._draw("watch time")
        duration = least(
            -self.mean_watch_seconds * log1p(-sample), lit(self.max_watch_seconds)
        )
        is_negative = self._draw("negative watch time") < self.negative_watch_time
        seconds = F.round(when(is_negative, -1 - 99 * sample).otherwise(duration), 2)
        is_present = self._draw("missing watch time") >= self.missing_watch_time
        return when(is_present, seconds.cast("string"))
