"""Tests that PII detection matches reference regexes and that sensitive terms are also redacted.

All names, addresses and numbers here are synthetic test data.
"""

import math
import random
import re

import pytest

from tests.llm.made_up import collect_by_id, create_documents_df, generate_text
from watchlake.llm.personal_data import find_sensitive_terms, sanitise


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def _find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def no_terms(spark):
    return find_sensitive_terms(create_documents_df(spark, []))


def test_pii_spans_match_reference_regexes(spark, no_terms):
    rng = random.Random(1)
    fragments = [*"@.+-_ (é\U0001f600\n0", "a@b.c", "255.", "256", "1.2.3.4", "+1 555"]
    fragments.append("4111 1111 1111 1111")
    texts = [
        *(
            None,
            "",
            "a@b.c_d@e.f",
            "0000000000255.1.1.1",
            "99999999999.1.1.1.1",
            "1 " * 50_000,
        ),
        "a@b" + ".c" * 50_000,
        "x@y.example " * 3_000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    rows = collect_by_id(sanitise(create_documents_df(spark, texts), no_terms))
    assert [row.spans for row in rows] == list(map(_find_reference_spans, texts))
    assert {span.kind for row in rows for span in row.spans} == REFERENCE_RULES.keys()


def test_redacts_overlapping_spans_once_and_preserves_duplicate_rows(spark, no_terms):
    texts = [None, "", *["é 1.2.3.4@b.example, +1 (555) 010-0100"] * 2]
    rows = collect_by_id(
        sanitise(create_documents_df(spark, texts, doc_id=[1, 2, None, None]), no_terms)
    )
    assert [row.sanitised for row in rows] == [None, "", *["é [EMAIL], [PHONE]"] * 2]
    assert sanitise(create_documents_df(spark, []), no_terms).collect() == []


def test_redacts_all_occurrences_of_identifying_terms(spark, capsys):
    texts = [
        "ask Zorblat in 94107",
        *(
            f"{generate_text(n, 1)} ask Zorblat in 94107 at zb@mail.example"
            for n in range(3)
        ),
        *["once Quux wrote to q@mail.example"] * 3,
        *(f"ask in 941{n} at mail example" for n in range(10, 99)),
        None,
    ]
    documents_df = create_documents_df(spark, texts)
    terms_df = find_sensitive_terms(documents_df)
    partial_score = pytest.approx(1 + math.log(3 / 4) / math.log(len(texts) / 3))
    assert sorted(terms_df.collect()) == [
        ("94107", partial_score, "941*"),
        ("zb", 1.0, "[REMOVED]"),
        ("zorblat", partial_score, "[REMOVED]"),
    ]
    sanitised_df = sanitise(documents_df, terms_df)
    rows = collect_by_id(sanitised_df)
    assert rows[0].spans == [("term", 4, 11), ("term", 15, 20)]
    assert rows[1].sanitised.endswith(" ask [REMOVED] in 941* at [EMAIL]")
    assert [span.kind for span in rows[1].spans] == ["term", "term", "email"]
    assert [row.sanitised for row in rows[7:]] == texts[7:]
    sanitised_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_detects_sensitive_terms_regardless_of_distance_from_entity(spark):
    body = generate_text("letter", 300)
    texts = [
        *(f"Zorblat {body} {n} one@mail.example two@mail.example" for n in range(3)),
        *(f"Quuxley {body} {n} three@mail.example" for n in range(8)),
        *(f"{body} {n} Quuxley three@mail.example" for n in range(2)),
        *(f"{body} {n % 8} one two three mail example" for n in range(100)),
    ]
    documents_df = create_documents_df(spark, texts)
    terms_df = find_sensitive_terms(documents_df)
    assert sorted(terms_df.collect()) == [
        ("quuxley", 1.0, "[REMOVED]"),
        ("zorblat", 1.0, "[REMOVED]"),
    ]
    assert (
        collect_by_id(sanitise(documents_df, terms_df))[0].sanitised
        == f"[REMOVED] {body} 0 [EMAIL] [EMAIL]"
    )
