"""Tests that the Jaccard similarity join matches brute force and pruning keeps true matches."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    collect_by_id,
    brute_force_components,
    create_documents_df,
    generate_text,
)
from watchlake.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    prune_candidates,
)
from watchlake.llm.shingles import ShingledTexts, SimilarityConfig


def _shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def test_edge_counts_and_clusters_match_brute_force_across_tiles(spark, many_seams):
    texts = [
        *(None, None, "", " \n", "two words", "Two\twords", "words two"),
        *(
            generate_text("exact", 44),
            generate_text("exact", 54),
            generate_text("just below", 44),
            generate_text("just below", 55),
        ),
        *(generate_text("chain", num_words) for num_words in (100, 120, 144, 172)),
        *[generate_text("copied", 30)] * 20,
        *(
            _apply_random_edits(generate_text("crowd", 120), seed, seed % 4)
            for seed in range(150)
        ),
        *(
            generate_text("shared", 20) + " " + generate_text(seed, seed % 9)
            for seed in range(40)
        ),
        *(
            generate_text("long", 40_000),
            _apply_random_edits(generate_text("long", 40_000), 0, 300),
        ),
    ]
    shingle_sets = list(map(_shingles, texts))

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    result_df = jaccard_join(create_documents_df(spark, texts), block_bytes=40_000)
    expected = brute_force_components(len(texts), is_near_duplicate)
    assert_same_rows(
        collect_sorted_rows(result_df.select("doc_id", "n_links", "class_id")), expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    texts = [text, text, text + " more", text, other_text, other_text, "", None]
    rows = collect_by_id(
        drop_near_duplicates(
            create_documents_df(spark, texts, doc_id=[5, 5, 7, None, None, None, 8, 9])
        )
    )
    expected = [(5, text), (8, ""), (9, None), (None, other_text)]
    assert [(row.doc_id, row.text) for row in rows] == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**25 * (1 - grid) ** 7
    expected = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(25, 32) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(("longer", "survivors"), [(104, 300), (250, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(longer, survivors):
    texts = [
        generate_text(seed, num_words)
        for seed in range(300)
        for num_words in (84, longer)
    ]
    config = SimilarityConfig()
    signatures = ShingledTexts(pa.array(texts), config).signatures
    remaining_candidates = (
        prune_candidates(signatures, row, np.array([row + 1]), config)
        for row in range(0, 600, 2)
    )
    assert sum(map(len, remaining_candidates)) == survivors
