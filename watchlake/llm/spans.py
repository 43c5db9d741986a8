"""Find, report and replace text spans using only built-in Spark functions.

A span is a struct (kind, start, end) with zero-based, end-exclusive code point offsets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from watchlake.llm.columns import let, prefix_scan


@dataclass(frozen=True)
class Detector:
    """Regex detector for the leftmost non-overlapping matches of `pattern` that pass `accepts`.

    Rejected matches are dropped, not retried. Texts without the substring `needs` are skipped.
    Use possessive quantifiers on repeated groups; otherwise Java recurses once per repetition.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the spans detected in non-null `text`, each with its `match`."""
        matches = regexp_extract_all(text, lit(self.pattern), 0)
        match_spans = let(
            matches, lambda values: when(size(values) > 0, self._locate(text, values))
        )
        spans = coalesce(when(text.contains(self.needs), match_spans), array())
        return F.filter(spans, lambda span: self.accepts(span["match"]))

    def _locate(self, text: Column, matches: Column) -> Column:
        gaps = F.slice(split(text, self.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda match, end: struct(
                lit(self.kind).alias("kind"),
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )


def combine_sorted_spans(span_arrays: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort by start offset, breaking ties by input order."""
    keyed_spans = transform(
        concat(*span_arrays),
        lambda span, i: struct(span["start"], i, span.alias("span")),
    )
    return sort_array(keyed_spans)["span"]


def add_uncovered_spans(spans: Column, candidates: Column) -> Column:
    """Add the `candidates` not contained in any of the sorted `spans`, preserving sort order."""

    def add_candidates(existing: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return ~exists(
                existing,
                lambda other: (other["start"] <= start) & (end <= other["end"]),
            )

        return combine_sorted_spans([existing, F.filter(candidates, is_uncovered)])

    return let(spans, add_candidates)


def drop_matched_text(spans: Column) -> Column:
    """Drop the matched text from each span so that the result is safe to store."""
    return transform(spans, lambda span: span.dropFields("match"))


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace the sorted `spans` in `text`. Overlapping spans share the first one's replacement."""

    def rebuild_text(running_max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            gap = substring(text, prev_end + 1, span["start"] - prev_end)
            return when(span["start"] >= prev_end, concat(gap, replacement_fn(span)))

        trailing_text = substr(text, element_at(running_max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    replaced = let(prefix_scan(spans["end"], greatest), rebuild_text)
    return when(size(spans) > 0, replaced).otherwise(text)


def span_report_columns(spans: Column, detectors: Sequence[Detector]) -> list[Column]:
    """Return a count per detector, a checksum of their spans, and all spans as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        parts = transform(
            selected, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    kinds = [detector.kind for detector in detectors]
    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
