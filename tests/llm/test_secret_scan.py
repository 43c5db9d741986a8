"""Tests for exact credential matching and for statistically separating random tokens from names.

All credentials here are synthetic test data.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import collect_by_id, create_documents_df
from watchlake.llm.randomness import compute_test_statistics
from watchlake.llm.secret_scan import compute_fdr_thresholds, scan_secrets

# Each rule is (regex, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = (
    "getElementsByTagNameNS internationalization2020 AbstractSingletonProxyFactoryBean "
    "/usr/local/share/applications this_is_a_long_variable_name ABCDEFGHIJKLMNOPQRSTUVWXYZ "
    "x86_64-unknown-linux-gnu Donaudampfschifffahrtsgesellschaft 2024-01-05_report_final_v2"
)


def _find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_credential_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *"=:\"' é\U0001f600",
        "Token=",
        "API_key",
        "ſecret",
        "AKIA",
        "B7" * 4,
        "0123456789ab",
    ]
    texts = [
        None,
        "",
        "token=abcde",
        "AKIA" + "Q" * 15,
        "AKIA" + "Q" * 16,
        "f" * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(600)]
    rows = collect_by_id(scan_secrets(create_documents_df(spark, texts)))
    pattern_spans = [
        [span for span in row.spans if span.kind != "random"] for row in rows
    ]
    assert pattern_spans == list(map(_find_reference_spans, texts))
    assert [row.redacted for row in rows[:6]] == [
        *texts[:4],
        "[REDACTED]",
        "[REDACTED]",
    ]


def test_redacts_random_tokens_and_preserves_non_secrets(spark):
    rng = random.Random(3)
    alphabets = (
        ascii_letters + digits + "+/",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    )
    lengths = (24, 40, 90) * 20
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in lengths
    ]
    texts = [NON_SECRETS, NON_SECRETS, *(f"é {token}." for token in tokens)]
    rows = collect_by_id(
        scan_secrets(
            create_documents_df(spark, texts, doc_id=[0, 0, *[None] * len(tokens)])
        )
    )
    assert [row.redacted for row in rows[:2]] == [NON_SECRETS] * 2
    assert sum(row.redacted == "é [REDACTED]." for row in rows) >= 0.95 * len(tokens)


def test_non_secrets_tighten_fdr_threshold_only_for_their_length_bucket(spark):
    rng = random.Random(4)
    secrets = [
        "".join(rng.choices(ascii_letters + digits, k=length)) for length in (20, 80)
    ]
    names = [f"aVeryOrdinaryName{number:04d}" for number in range(3_000)]
    assert compute_fdr_thresholds(create_documents_df(spark, secrets)).keys() == {
        "base62/5",
        "base62/7",
    }
    assert compute_fdr_thresholds(
        create_documents_df(spark, secrets + names)
    ).keys() == {"base62/7"}


def test_detects_keys_of_16_to_19_characters_without_keyword(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=n)) for n in (16, 17, 18, 19) * 25
    ]
    names = "responsibilities getElementsByName /usr/local/share max_retry_attempts"
    rows = collect_by_id(scan_secrets(create_documents_df(spark, [names, *keys])))
    assert rows[0].redacted == names
    detected_lengths = [len(row.text) for row in rows if row.redacted == "[REDACTED]"]
    assert set(detected_lengths) == {16, 17, 18, 19}
    assert len(detected_lengths) >= 0.6 * len(keys)


def test_words_and_short_names_do_not_reduce_recall_for_longer_keys(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices(ascii_letters + digits, k=n)) for n in (20, 24) * 15]
    words = ["".join(rng.choices(ascii_lowercase, k=22)) for _ in range(1_000)]
    names = [f"ordinaryName{number:05d}" for number in range(1_000)]
    non_secrets = [*words, *map(str.upper, words), *map(str.title, words), *names]
    baseline = [
        row.redacted
        for row in collect_by_id(scan_secrets(create_documents_df(spark, keys)))
    ]
    assert baseline.count("[REDACTED]") >= 0.8 * len(keys)
    rows = collect_by_id(scan_secrets(create_documents_df(spark, keys + non_secrets)))
    assert [row.redacted for row in rows] == baseline + non_secrets


def test_randomness_statistics_match_reference_formulas(spark):
    token = "00ff3a9c1be2774d"
    alphabet = digits + "abcdef"
    symbols = np.array([alphabet.index(char) for char in token])
    centred, num_pairs = symbols - 7.5, len(token) - 1
    stats = (
        spark.range(1)
        .select(compute_test_statistics(lit(token), lit(alphabet)))
        .first()[0]
    )
    assert stats.uniformity == pytest.approx(
        ((np.bincount(symbols, minlength=16) - 1) ** 2).sum()
    )
    sign_changes = np.diff(centred > 0).sum()
    lag_product_sum = centred[1:] @ centred[:-1]
    assert stats.runs == pytest.approx(
        (sign_changes - num_pairs / 2) / (num_pairs / 4) ** 0.5
    )
    assert stats.serial == pytest.approx(
        lag_product_sum / np.var(range(16)) / num_pairs**0.5
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
