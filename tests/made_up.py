"""Test data builders. All records, including the malformed ones, are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from watchlake import schemas
from watchlake.sources.parquet_table import from_records

_SCHEMAS = {
    "activity_bronze": schemas.BRONZE_SCHEMA,
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "activity_history": schemas.EVENTS_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    "load_checkpoints": schemas.LOAD_MARKS_SCHEMA,
    "trial_activity": schemas.EVENTS_SCHEMA,
    "account_reviews": schemas.ACCOUNT_REVIEWS_SCHEMA,
}

USERS = [None, "", "u1", "u1 ", "U1", "u2", "u3", "u4", "u5", "ｚ", "\U0001f600"]
TITLES = [
    None,
    "",
    "c1",
    "c1 ",
    "C1",
    "c2",
    "c3",
    "c4",
    "c5",
    "\U0001f3ac" * 20,
    "c" * 21,
]
DEVICES = ["mobile", "Mobile", "  ", " ", 'tv, "hotel"', "télé", "d" * 280]
UNSAFE_PARTITION_VALUES = [
    "a/b=c%2F",
    "アジア",
    "__HIVE_DEFAULT_PARTITION__",
    "r" * 300,
]
REGIONS = ["NA", "EU", "EU ", " NA", "eu", *UNSAFE_PARTITION_VALUES]
EVENT_TYPES = [
    *["play"] * 6,
    *["search", "like", "share"] * 2,
    "comment",
    "skip",
    "PLAY",
    "",
    None,
]

TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "09/03/2025 02:30:00",
    "2025-03-09T02:30:00",
    "03-09-2025 02:30:00",
    "03/03/2025 00:00:00",
    "2025-03-07 01:00:00",
    "2025-03-07 00:59:59",
    "2025-03-10 01:00:00",
    "13/03/2025 23:59:59",
    "1969-12-31 23:59:59",
]
BAD_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30 10:00:00",
    "2025-03-09 25:00:00",
    "2025-3-9 02:30:00",
    " 2025-03-09 02:30:00",
    "2025-03-09 02:30:00\n",
    "2025-03-09 02:30:00.5",
    "2025-03-09T02:30:00Z",
    "2025-03-09",
]
NON_NUMERIC_VALUES = ["abc", "1,5", "NaN"]
WATCH_TIMES = [
    None,
    "",
    " ",
    "10.5",
    "10.50",
    " 10.5 ",
    "1.05e1",
    "0",
    "-0.0",
    "-1",
    *NON_NUMERIC_VALUES,
]


def make_event(
    user: str | None,
    event_time: datetime | str,
    event_type: str | None = "play",
    **fields,
) -> dict:
    """Build a cleaned event with calendar columns derived from its timestamp."""
    event_ts = (
        datetime.fromisoformat(event_time)
        if isinstance(event_time, str)
        else event_time
    )
    return {
        "user_id": user,
        "event_type": event_type,
        "device": "mobile",
        "region": "EU",
        "watch_time": 10.0,
        "content_id": "c1",
        "hour": event_ts.hour,
        "day_of_week": event_ts.isoweekday() % 7 + 1,
        "day_name": event_ts.strftime("%A"),
        "is_weekend": event_ts.isoweekday() >= 6,
        "event_ts": event_ts,
        "activity_date": event_ts.date(),
        **fields,
    }


def make_bronze_record(
    user: str | None, timestamp: str | None, ingestion_ts: str, **fields
) -> dict:
    """Build a bronze record, defaulting to a valid play event."""
    return {
        "user_id": user,
        "event_type": "play",
        "timestamp": timestamp,
        "device": "mobile",
        "region": "EU",
        "watch_time": "10",
        "content_id": "c1",
        "_ingestion_ts": ingestion_ts,
        "_source_file": f"{ingestion_ts[:10]}.csv",
        **fields,
    }


def create_events_df(spark: SparkSession, events: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the events schema."""
    return from_records(spark, events, schemas.EVENTS_SCHEMA)


def create_bronze_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the bronze schema."""
    return from_records(spark, records, schemas.BRONZE_SCHEMA)


def write_landing_csv(landing_dir: str, file_name: str, *lines: str) -> None:
    """Write a CSV file with the standard header to the landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    Path(landing_dir, file_name).write_text(
        "\n".join([schemas.CSV_HEADER, *lines, ""]), encoding="utf-8"
    )


def write_test_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the five main tables with low-cardinality values to force ties and duplicates."""
    rng = random.Random(seed)
    return {
        "activity_history": _generate_history(rng),
        "activity_bronze": _generate_bronze_records(rng),
        "landing_lines": _generate_landing_lines(rng),
        "run_log": _generate_run_log(rng),
        "load_checkpoints": [
            {"last_ingestion_ts": high_water_mark, "updated_at": "2025-03-12T00:00:00"}
            for high_water_mark in (
                None,
                "2025-03-10T01:00:00",
                "2025-03-08T01:00:00",
                "2025-03-10T01:00:00",
            )
        ],
    }


def _generate_history(rng: random.Random) -> list[dict]:
    """Generate sessions spanning hour, day and week boundaries, with gaps around the thresholds."""
    sundays = [
        datetime(2024, 12, 8, 22, 30) + timedelta(weeks=week) for week in range(7)
    ]
    edge_case_starts = map(
        datetime.fromisoformat,
        ["1969-12-31T23", "2024-12-31T23:59", "2025-03-09T01:45"],
    )
    rows = []
    for start in [*sundays, *edge_case_starts]:
        for user in [*rng.sample(USERS, 7), *["shared"] * 3]:
            event_ts = start + timedelta(seconds=rng.choice([0, 1, 1_799]))
            for _ in range(rng.randint(1, 14)):
                event_ts += timedelta(
                    seconds=rng.choice([0, 0, 1, 59, 60, 900, 1_800, 1_801])
                )
                fields = {
                    "device": rng.choice(DEVICES),
                    "region": rng.choice(["NA"] * 12 + REGIONS + [""]),
                    "watch_time": rng.choice(
                        [0.0, -0.0, 0.5, 59.0, 60.0, 901.0, 200_000.0]
                    ),
                    "content_id": rng.choice(TITLES),
                }
                rows.append(
                    make_event(user, event_ts, rng.choice(EVENT_TYPES), **fields)
                )
    burst_start = datetime(2025, 1, 5, 23, 59, 40)
    rows += [
        make_event("script", burst_start + timedelta(seconds=2 * step))
        for step in range(45)
    ]
    rows += [
        make_event("fast", burst_start + timedelta(seconds=step))
        for step in [*range(29), 60]
    ]
    rows += [
        make_event("u2", burst_start, watch_time=math.inf, content_id=content_id)
        for content_id in ("c6", "c7")
    ]
    rows += [make_event(None, "2025-01-29 12:00:00", region="MEA", content_id="c8")]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_raw_fields(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice([None, "", "u1", "u1", "u1", "u1 "]),
        "event_type": rng.choice(["play", "play", "play", "like", None]),
        "timestamp": rng.choice(TIMESTAMPS * 4 + BAD_TIMESTAMPS),
        "device": rng.choice([None, "", None, "", rng.choice(DEVICES)]),
        "region": rng.choice([None, "", "unknown", rng.choice(REGIONS)]),
        "watch_time": rng.choice(WATCH_TIMES),
        "content_id": rng.choice(["c1", "c1", rng.choice(TITLES)]),
    }


def _generate_bronze_records(rng: random.Random) -> list[dict]:
    batch_timestamps = [
        "2025-02-30T00:00:00",
        "2025-03-10T01:00:00",
        "2025-03-10T01:00:00.000001",
    ]
    latest_batch_ts = "2025-03-14T02:00:00.5"
    base_records = [_generate_raw_fields(rng) for _ in range(500)] + [
        dict.fromkeys(schemas.RAW_FIELDS)
    ]
    records_with_duplicates = (
        base_records + rng.choices(base_records, k=150) + [base_records[0]] * 300
    )
    rows = [
        {
            **fields,
            "_ingestion_ts": rng.choice([*batch_timestamps, latest_batch_ts]),
            "_source_file": rng.choice("abé"),
        }
        for fields in records_with_duplicates
    ]
    return [
        *rows,
        make_bronze_record(
            "u9",
            "2025-01-01 00:00:00",
            batch_timestamps[1],
            watch_time="Infinity",
            content_id="c9",
        ),
        make_bronze_record(
            "u9", "2025-01-01 00:00:00", latest_batch_ts, watch_time="-Infinity"
        ),
        make_bronze_record(
            "u9",
            "2025-01-02 00:00:00",
            latest_batch_ts,
            device="line\r\nbreak\\",
            region="\r",
        ),
        {
            **rows[1],
            "_ingestion_ts": latest_batch_ts,
            "_source_file": "\U0001f4c1 again",
        },
    ]


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    def format_field(value: str | None) -> str:
        text = (value or "").replace('"', "").strip("\n")
        return f'"{text}"' if "," in text or rng.random() < 0.2 else text

    def make_line() -> str:
        return ",".join(map(format_field, _generate_raw_fields(rng).values()))

    header = schemas.CSV_HEADER
    duplicate_lines = [make_line() for _ in range(10)]
    edge_case_lines = [
        "",
        "   ",
        header,
        ",,,,,,",
        "#u1,play,2025-03-09 02:30:00",
        "u1;play;2025-03-09 02:30:00;mobile;EU;1;c1",
        "u1,play,2025-03-09 02:30:00,mobile,EU,Infinity,c1,",
        'u1,play,2025-03-09 02:30:00,"back\\",EU,1,c1,retry,2',
    ]
    files = {
        "a.csv": [
            header,
            *duplicate_lines,
            *edge_case_lines,
            *(make_line() for _ in range(60)),
        ],
        "_b 100%+ü:=.csv.gz": [
            header,
            *duplicate_lines,
            *(make_line() for _ in range(60)),
        ],
        "header_only.csv": [header],
        "no_header.csv": [make_line(), make_line()],
        "blank_first.csv": ["", make_line(), make_line()],
        "sub/folder.csv": [header.upper(), *edge_case_lines, *duplicate_lines],
    }
    rows = [
        {"file_name": name, "line_no": 3 * index + 2, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_run_log(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 23, 59),
        datetime(2025, 3, 10),
    ]
    return [
        {
            "run_id": run_id,
            "run_timestamp": rng.choice(timestamps * 3 + [None]),
            "layer": rng.choice(["bronze", "silver", "gold"]),
            "rows_processed": rng.choice([None, 0, 7, 1_000]),
            "status": rng.choice(
                ["success", "success", "success", "SUCCESS", "failed"]
            ),
            "duration_sec": rng.choice(
                [None, 0.0, -1.005, 1.005, 2.675, 8.0, math.inf, math.nan]
            ),
            "notes": rng.choice([None, "two\nlines"]),
        }
        for run_id in rng.sample(range(-50, 500), 120)
    ]
