"""Tests that substring deduplication matches a brute-force sliding-window implementation."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import collect_by_id, create_documents_df, generate_text
from watchlake.llm.repeats import remove_repeated_substrings
from watchlake.llm.suffix_ranks import SamplingConfig, sample_suffixes


def _brute_force(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def _assert_equals_brute_force(documents_df, window):
    rows = collect_by_id(remove_repeated_substrings(documents_df, min_bytes=window))
    assert len(rows) == documents_df.count()
    for row, expected in zip(
        rows, _brute_force([row.text for row in rows], window), strict=True
    ):
        assert (row.removed, row.kept) == expected, row.doc_id


def test_removes_repeated_substrings_at_exact_byte_offsets(spark, many_seams):
    ascii_text = generate_text("passage", 200, "abcdefgh")
    line = generate_text("line", 12) + "\n"
    shared_text = generate_text("common", 60)
    texts = [
        *(None, "", "short", "short", "y" * 200, "z" * 201),
        *(f"{delimiter}{ascii_text[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[300:500]}{delimiter}" for delimiter in "34"),
        *(
            generate_text(1, 50) + ascii_text[600:700],
            ascii_text[700:800] + generate_text(2, 50),
            ascii_text[600:800],
        ),
        *(f"é{ascii_text[850:1060]}é", f"©{ascii_text[850:1060]}è"),
        *[generate_text("copied", 80)] * 3,
        generate_text("copied", 80)[100:400] + generate_text(3, 40),
        generate_text(4, 30)
        + line * 40
        + generate_text(5, 30)
        + "ab" * 3_000
        + generate_text(6, 9),
        generate_text(7, 30) + line * 4,
        generate_text("long", 30_000) + shared_text,
        *(
            generate_text(n, 9) + shared_text[n % 40 :] + generate_text(-n, 9)
            for n in range(100, 250)
        ),
    ]
    ids = [None, *range(1, 15), 15, 15, *range(17, len(texts))]
    _assert_equals_brute_force(create_documents_df(spark, texts, doc_id=ids), 200)


def test_short_window_matches_brute_force_on_periodic_two_letter_text(
    spark, many_seams
):
    rng = random.Random(1)

    def generate_segment():
        return "".join(rng.choices("ab", k=rng.randint(1, 25))) * rng.choice(
            [1, 1, 1, 2, 9]
        )

    texts = [
        "".join(generate_segment() for _ in range(rng.randint(0, 6)))
        for _ in range(300)
    ]
    _assert_equals_brute_force(create_documents_df(spark, texts), 23)


def test_collapses_periodic_text_before_suffix_sorting(spark):
    texts_df = create_documents_df(spark, ["a" * 500_000]).selectExpr(
        "doc_id AS text_id", "text"
    )
    assert sample_suffixes(texts_df, SamplingConfig(200)).count() < 200


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_rejects_window_too_short_to_sample():
    with pytest.raises(ValueError, match="at least 11"):
        SamplingConfig(10)
