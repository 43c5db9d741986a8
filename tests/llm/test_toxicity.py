"""Tests for toxicity feature extraction and for learning unseen toxic terms."""

import math

import pyarrow as pa
import pytest

from tests.llm.made_up import collect_by_id, create_documents_df, generate_text
from watchlake.llm.toxicity import fit_toxicity, score_toxicity
from watchlake.llm.toxicity_features import FEATURES, Featuriser, stem_frequencies


def _create_labels_df(spark, doc_ids, labels):
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "toxic": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(["YOU are an idi0t, a grumpkins!!", "grumpkin", None, ""])
    abusive_row, single_word_row, *empty_rows = Featuriser(
        {"grump": 5.0, "are ": 2.0}
    ).features(texts)
    assert dict(zip(FEATURES, abusive_row, strict=True)) == pytest.approx(
        {
            "insult_density": 1 / 6,
            "lexicon_density": 2 / 6,
            "lexicon_weight_density": 7 / 6,
            "lexicon_peak_weight": 5,
            "strong_density": 1 / 6,
            "second_person_density": 1 / 6,
            "second_person_proximity": 1 / 3,
            "capital_rate": 3 / 22,
            "punctuation_rate": 3 / 22,
            "exclamation_rate": 2 / 22,
            "obfuscation_rate": 1 / 22,
            "log_words": math.log(7),
        }
    )
    assert single_word_row[FEATURES.index("second_person_proximity")] == 0
    assert not any(row.any() for row in empty_rows)


def test_stem_frequencies_count_each_distinct_word_once_per_text():
    batches = stem_frequencies(pa.array(["grumpy Grumpy grumps", None, "grumpy"]))
    counts = {
        stem: counts
        for batch in batches
        for stem, *counts in zip(*batch.values(), strict=True)
    }
    assert (counts["grump"], counts["grumpy "]) == ([3, 2], [2, 2])


def test_learns_unseen_insults_and_scores_edge_case_rows(spark):
    def make_text(seed):
        insults = (
            f" grumpkin {generate_text(-seed, 3)} snarf{generate_text(seed + 0.5, 1)}"
            * (seed % 4 == 0)
        )
        return generate_text(seed, 20 + seed % 30) + insults

    texts = [
        *map(make_text, range(400)),
        None,
        "",
        generate_text("long", 50_000),
        make_text(0),
        make_text(0),
    ]
    documents_df = create_documents_df(spark, texts, doc_id=[*range(403), None, None])
    doc_ids = [*range(300), 0, 1, None, 400, 9_999]
    labels_df = _create_labels_df(
        spark, doc_ids, [int(n % 4 == 0) for n in range(300)] + [1, None, 1, 0, 1]
    )
    rows = collect_by_id(
        score_toxicity(documents_df, fit_toxicity(documents_df, labels_df, trees=4))
    )
    assert [row.predicted for row in rows[300:]] == [1, 0, 0, 0] * 25 + [0, 0, 0, 1, 1]
    assert all(0 <= row.score <= 1 for row in rows)


def test_falls_back_to_base_rate_when_a_class_is_missing(spark):
    documents_df = create_documents_df(spark, ["a", "b", None])
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(documents_df, _create_labels_df(spark, [0, 1], [0, 0]))
    rows = collect_by_id(score_toxicity(documents_df, model))
    assert [(row.score, row.predicted) for row in rows] == [(0.125, 0)] * 3
    assert (
        score_toxicity(
            empty_df, fit_toxicity(empty_df, _create_labels_df(spark, [], []))
        ).collect()
        == []
    )
