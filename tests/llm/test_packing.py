"""Tests that best-fit packing assigns every token once and uses the cheapest capacity that fits."""

import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import create_documents_df
from watchlake.llm.packing import pack_best_fit, find_cheapest_capacity, pack_sequences

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def _create_sized_documents(spark, sizes, ids):
    texts = [None if size is None else str(size) for size in sizes]
    return create_documents_df(spark, texts, doc_id=ids).withColumnRenamed(
        "text", "size"
    )


def test_selects_cheapest_capacity_and_best_fit_bin():
    bins, offsets = pack_best_fit([20, 13, 9, 7, 3, 3, 1], COSTS)
    assert (bins, offsets) == ([0, 1, 0, 2, 0, 1, 2], [0, 0, 20, 0, 29, 13, 7])
    assert [
        find_cheapest_capacity(num_tokens, COSTS) for num_tokens in (32, 16, 8, 9)
    ] == [32, 16, 8, 16]


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(5)
    sizes = [
        None,
        0,
        32,
        33,
        5_000,
        *[7] * 300,
        *(rng.randint(1, 30) for _ in range(700)),
    ]
    ids = [*range(5), *[None] * 100, *[9] * 200, *range(10, 710)]
    documents_df = _create_sized_documents(spark, sizes, ids)
    packed_df = pack_sequences(documents_df, costs=COSTS, shard_pieces=300)
    tokens_by_document = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in packed_df.collect():
        tokens_by_document[chunk.doc_id, chunk["copy"]] += range(
            chunk.start, chunk.start + chunk.length
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)

    assert all(
        sorted(tokens) == list(range(len(tokens)))
        for tokens in tokens_by_document.values()
    )
    packed_sizes = Counter(
        (doc_id, len(tokens)) for (doc_id, _), tokens in tokens_by_document.items()
    )
    assert packed_sizes == Counter(
        (doc_id, size or 0) for doc_id, size in zip(ids, sizes, strict=True)
    )
    assert [chunk.length for chunk in chunks_by_sequence.pop(None)] == [0, 0]
    for chunks in chunks_by_sequence.values():
        positions = sorted(
            chunk.offset + token for chunk in chunks for token in range(chunk.length)
        )
        assert positions == list(range(chunks[0].filled))
        assert {chunk.capacity for chunk in chunks} == {
            find_cheapest_capacity(len(positions), COSTS)
        }
    assert sum(
        chunks[0].capacity for chunks in chunks_by_sequence.values()
    ) < 1.05 * sum(sizes[1:])
    rerun_df = pack_sequences(
        documents_df.repartition(3), costs=COSTS, shard_pieces=300
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(packed_df)


def test_empty_input_returns_no_rows_and_empty_costs_raise(spark):
    assert pack_sequences(_create_sized_documents(spark, [], [])).collect() == []
    with pytest.raises(ValueError, match="at least one length"):
        pack_sequences(_create_sized_documents(spark, [], []), costs={})
