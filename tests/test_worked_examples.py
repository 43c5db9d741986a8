"""Tests of analytics and quality queries against hand-computed results at exact boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import make_event, make_bronze_record, write_test_tables
from watchlake.analytics import queries as analytics
from watchlake.quality import queries as quality

MONDAY = datetime(2025, 1, 6, 12)
FIRST = "2025-04-01T02:00:00"
SECOND = "2025-04-02T02:00:00"


def at(seconds=0, *, days=0):
    return MONDAY + timedelta(days, seconds)


def day(offset):
    return at(days=offset).date()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, events=(), bronze_records=()):
        data_dir = write_test_tables(
            tmp_path, activity_history=events, activity_bronze=bronze_records
        )
        return collect_sorted_rows(query(spark, data_dir))

    return run_query


def test_funnel_requires_strictly_increasing_timestamps(run):
    steps = {
        "all": [(0, "search"), (1, "play"), (2, "like"), (3, "share")],
        "tied": [(0, "search"), (0, "play")],
        "early_like": [(0, "search"), (1, "like"), (2, "play"), (3, "share")],
        "no_search": [(0, "play"), (1, "like")],
        None: [(0, "search"), (1, "play")],
    }
    events = [
        make_event(user, at(offset), event_type)
        for user in steps
        for offset, event_type in steps[user]
    ]
    result = run(analytics.engagement_funnel, [*events, make_event("tied", at(days=1))])
    assert_same_rows(result, [(day(0), 3, 2, 1, 1), (day(1), 0, 0, 0, 0)])


# User "a" is inactive in week 2; "b" is active on the Sunday of week 1 and the Monday of week 2.
WEEKLY_VISITS = [
    make_event(user, at(days=offset))
    for user, offsets in {"a": (0, 14), "b": (6, 7), "c": (8, 28)}.items()
    for offset in offsets
]


def test_cohort_retention_counts_users_returning_after_inactive_week(run):
    assert_same_rows(
        run(analytics.cohort_retention, WEEKLY_VISITS),
        [
            (day(0), 0, 2, 2, 1.0),
            (day(0), 1, 2, 1, 0.5),
            (day(0), 2, 2, 1, 0.5),
            (day(7), 0, 1, 1, 1.0),
            (day(7), 3, 1, 1, 1.0),
        ],
    )


def test_growth_accounting_distinguishes_returning_from_retained_users(run):
    assert_same_rows(
        run(analytics.weekly_growth_accounting, WEEKLY_VISITS),
        [
            (day(0), 2, 2, 0, 0, 0),
            (day(7), 2, 1, 1, 0, 1),
            (day(14), 1, 0, 0, 1, 2),
            (day(28), 1, 0, 0, 1, 0),
        ],
    )


def test_rolling_windows_end_after_seven_and_thirty_days(run):
    events = [
        make_event("a", at()),
        *(make_event(None, at(days=offset)) for offset in (6, 7, 29, 30)),
    ]
    assert_same_rows(
        run(analytics.rolling_active_users, events),
        [
            (day(0), 1, 1, 1, 1.0),
            (day(6), 0, 1, 1, 0.0),
            (day(7), 0, 0, 1, 0.0),
            (day(29), 0, 0, 1, 0.0),
            (day(30), 0, 0, 0, None),
        ],
    )


def test_transitions_exclude_gaps_over_thirty_minutes(run):
    steps = [(0, "play"), (0, "play"), (0, "like"), (1_800, "stop"), (3_601, "play")]
    assert_same_rows(
        run(
            analytics.event_transitions,
            [make_event("a", at(offset), event_type) for offset, event_type in steps],
        ),
        [
            ("like", "play", 1, 1.0, 0.0),
            ("play", "play", 1, 0.5, 0.0),
            ("play", "stop", 1, 0.5, 1_800.0),
        ],
    )


def test_play_is_attributed_to_latest_search_within_thirty_minutes(run):
    searches = [
        make_event(user, at(offset), "search")
        for user in ("a", None)
        for offset in (-5, 0, 0)
    ]
    plays = [
        *(make_event("a", at(offset)) for offset in (0, 1_800, 1_800, 1_801)),
        make_event(None, at(1)),
    ]
    assert_same_rows(
        run(analytics.play_search_attribution, searches + plays),
        [
            ("a", "c1", at(), at(), 0),
            *[("a", "c1", at(1_800), at(), 1_800)] * 2,
            ("a", "c1", at(1_801), None, None),
            (None, "c1", at(1), None, None),
        ],
    )


def test_peak_concurrency_rounds_durations_up_and_spans_midnight(run):
    midnight = 12 * 3_600
    plays = [
        (0, 10.0),
        (10, 9.1),
        (19, 1.0),
        (19, 0.0),
        (midnight - 1, 2.0),
        (midnight, 5.0),
    ]
    events = [
        make_event("a", at(offset), watch_time=duration) for offset, duration in plays
    ]
    assert_same_rows(
        run(analytics.peak_concurrent_plays, events),
        [("EU", day(0), 4, 2, at(19)), ("EU", day(1), 1, 2, at(midnight))],
    )


def test_exactly_half_or_double_baseline_is_not_anomalous(run):
    fifth_week = {"silent": 0, "half": 5, "double": 20, "more": 21}
    counts = {
        region: (8, 9, 11, 40, last_count) for region, last_count in fifth_week.items()
    }
    events = [
        make_event("a", at(days=7 * week), region=region)
        for region, weekly_counts in (counts | {"small": (9, 9, 10, 10, 50)}).items()
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    result = run(analytics.region_activity_anomalies, events)
    assert {row[3:] for row in result if row[1] < day(28)} == {(None, "unrated")}
    assert_same_rows(
        [(row[0], *row[2:]) for row in result if row[1] == day(28)],
        [
            ("silent", 0, 10.0, "drop"),
            ("half", 5, 10.0, "normal"),
            ("double", 20, 10.0, "normal"),
            ("more", 21, 10.0, "spike"),
            ("small", 50, 9.5, "unrated"),
        ],
    )


def test_quality_gate_passes_batch_exactly_at_thresholds(run):
    def make_batch(batch_ts, user_numbers):
        rows = [
            make_bronze_record(f"u{number}", "2025-03-01 10:00:00", batch_ts)
            for number in user_numbers
        ]
        return [row | invalid_fields.get(row["user_id"], {}) for row in rows]

    invalid_fields = dict.fromkeys(("u0", "u1", "u2"), {"device": ""}) | {
        "u50": {"timestamp": "never"}
    }
    bronze_records = make_batch(FIRST, range(100)) + make_batch(SECOND, range(96, 196))
    assert run(quality.batch_quality_gate, bronze_records=bronze_records) == [
        (FIRST, 100, 0, 3, 0, 0, 1, 0, True),
        (SECOND, 100, 0, 0, 0, 0, 0, 4, False),
    ]


def test_late_batch_restates_dau_with_new_events_only(run):
    bronze_records = [
        make_bronze_record("a", "2025-03-01 10:00:00", FIRST),
        make_bronze_record("a", "2025-03-01 10:00:00", SECOND),
        make_bronze_record("a", "2025-03-01 11:00:00", SECOND),
        make_bronze_record("b", "2025-03-01 11:00:00", SECOND),
        make_bronze_record(None, "2025-03-01 11:00:00", SECOND),
        make_bronze_record("c", "2025-03-01 11:00:00", SECOND, watch_time="-1"),
    ]
    assert run(quality.dau_restatements, bronze_records=bronze_records) == [
        (date(2025, 3, 1), FIRST, 1, 1, 1, 1),
        (date(2025, 3, 1), SECOND, 3, 1, 4, 2),
    ]
