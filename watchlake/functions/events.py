"""Shared predicates for classifying cleaned events, such as plays and reactions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from watchlake.functions.numbers import is_finite

REACTION_TYPES = ("like", "share", "comment")
BROWSING_TYPES = ("search", "skip")

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 1_800


def is_play() -> Column:
    """Check whether the event type is exactly 'play'."""
    return expr("event_type = 'play'")


def is_timed_play() -> Column:
    """Check for a play with a positive, finite watch time (0 means missing, infinity invalid)."""
    return is_play() & (col("watch_time") > 0) & is_finite("watch_time")


def is_reaction() -> Column:
    """Check whether the event is a like, a share or a comment."""
    return col("event_type").isin(*REACTION_TYPES)


def has_user() -> Column:
    """Check whether the event has a non-null `user_id`."""
    return expr("user_id IS NOT NULL")


def has_title() -> Column:
    """Check whether the event has a non-null `content_id`."""
    return expr("content_id IS NOT NULL")


def is_identified_play() -> Column:
    """Check whether the event is a play with both a `user_id` and a `content_id`."""
    return is_play() & has_user() & has_title()
