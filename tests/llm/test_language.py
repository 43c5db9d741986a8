"""Tests that n-gram profiles and out-of-place distances match a reference implementation."""

import re
from collections import Counter

import pytest

from tests.llm.made_up import collect_by_id, create_documents_df, generate_text
from watchlake.llm.language import identify_languages, is_recognised, learn_profiles

ALPHABETS = {
    "latin": "aaeeiourstnlé",
    "other": "aaoouukkpstnm",
    "wide": "".join(map(chr, range(0x4E00, 0x5600))),
}


def _build_profile(text, size):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(ngram_counts, key=lambda ngram: (-ngram_counts[ngram], ngram))[:size]


def _reference_score(doc_profile, lang_profile):
    ranks = {ngram: rank for rank, ngram in enumerate(lang_profile)}
    distances = (
        abs(ranks[ngram] - n) if ngram in ranks else 1_000
        for n, ngram in enumerate(doc_profile)
    )
    return 1 - sum(distances) / (1_000 * len(doc_profile))


@pytest.fixture(scope="module")
def training():
    return [
        (lang, generate_text((lang, n), 300, ALPHABETS[lang]))
        for lang in ALPHABETS
        for n in (1, 2, 2)
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    invalid_samples = [(None, "no label"), ("latin", None), ("digits", "12")]
    labels, texts = zip(*training, *invalid_samples, strict=True)
    return learn_profiles(create_documents_df(spark, texts, lang=labels))


def test_profiles_rank_ngrams_from_all_labelled_text(profiles, training):
    text_by_lang = {
        lang: " ".join(text for label, text in training if label == lang)
        for lang in ALPHABETS
    }
    assert profiles == {
        lang: _build_profile(text, 1_000) for lang, text in text_by_lang.items()
    }


def test_predicts_language_with_minimum_distance(spark, profiles, many_seams):
    cases = [
        (lang, num_words)
        for lang in ALPHABETS
        for num_words in (*range(20, 35), 30_000)
    ]
    texts = [
        generate_text(num_words, num_words, ALPHABETS[lang]).title() + " 42!"
        for lang, num_words in cases
    ]
    rows = collect_by_id(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    for row in rows:
        doc_profile = _build_profile(row.text, 300)
        _, second_best, best = sorted(
            _reference_score(doc_profile, lang_profile)
            for lang_profile in profiles.values()
        )
        assert (row.score, row.margin) == pytest.approx((best, best - second_best))


def test_texts_without_letters_or_in_unknown_script_are_not_recognised(spark, profiles):
    documents_df = create_documents_df(
        spark, [None, "", "12 ?", "ωμέγα"], score=[""] * 4
    )
    classified_df = identify_languages(documents_df, profiles)
    predictions = [(row.lang_pred, row.score) for row in collect_by_id(classified_df)]
    assert predictions == [("und", 0.0)] * 3 + [("latin", 0.0)]
    assert classified_df.filter(is_recognised()).isEmpty()


def test_empty_input_returns_no_profiles_and_no_rows(spark):
    empty_df = create_documents_df(spark, [], lang=[])
    assert learn_profiles(empty_df) == {}
    assert identify_languages(empty_df, {}).collect() == []
    assert (
        identify_languages(create_documents_df(spark, ["word"]), {}).first().lang_pred
        == "und"
    )
