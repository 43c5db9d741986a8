"""Tests that source mixing meets per-source targets and orders documents by their schedules."""

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import collect_by_id, create_documents_df
from watchlake.llm.columns import word_count
from watchlake.llm.curriculum import plan_curriculum, build_training_order
from watchlake.llm.recipes import build_tiered_recipe
from watchlake.session import SHUFFLE_PARTITIONS, temporary_settings


def _create_sized_documents(spark, texts, **columns):
    return create_documents_df(spark, texts, **columns).withColumn(
        "size", word_count("text")
    )


def _create_recipe_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS recipe(source, weight, schedule)"
    )


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark):
    sources = ["a"] * 2 + ["b"] * 40 + ["c"] * 400 + ["d"] * 2 + [None] * 200
    texts = ["w " * 10] * 442 + [None, ""] + ["w\tw\nw w w"] * 199 + ["w " * 585]
    documents_df = _create_sized_documents(
        spark, texts, source=sources, doc_id=[None, None, *[7] * 40, *range(602)]
    )
    plan_df = plan_curriculum(documents_df, build_tiered_recipe(documents_df))
    rows = collect_by_id(plan_df)

    # 6,000 words at weights 5, 2, 1, 5 and 2: capping "a", "b" and "d" leaves 4,740 for the rest.
    targets = {"a": 60, "b": 1_200, "c": 1_580, "d": 0, None: 3_160}
    assert len(rows) == len(texts)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "40"}):
        rerun_df = plan_curriculum(
            documents_df.repartition(3), build_tiered_recipe(documents_df)
        )
        assert collect_sorted_rows(
            rerun_df.select("doc_id", "taken")
        ) == collect_sorted_rows(plan_df.select("doc_id", "taken"))


def test_source_proportions_follow_schedules_and_positions_track_cumulative_tokens(
    spark,
):
    documents_df = _create_sized_documents(
        spark, ["w w"] * 2_001, source=["early", "late"] * 1_000 + ["unlisted"]
    )
    recipe_df = _create_recipe_df(
        spark, "('early', 1, array(2D, 1D, 0D))", "('late', 1, array(0D, 1D, 2D))"
    )
    ordered_rows = build_training_order(
        plan_curriculum(documents_df, recipe_df)
    ).collect()
    assert len(ordered_rows) == 2_000
    assert all(
        abs(row.position - (2 * n + 1)) <= 2 for n, row in enumerate(ordered_rows)
    )
    for prefix_length in (200, 1_000, 1_500):
        late_count = sum(row.source == "late" for row in ordered_rows[:prefix_length])
        assert late_count == pytest.approx(1_000 * (prefix_length / 2_000) ** 2, abs=1)


def test_empty_input_returns_no_rows(spark):
    documents_df = _create_sized_documents(spark, [], source=[])
    assert (
        build_training_order(
            plan_curriculum(documents_df, build_tiered_recipe(documents_df))
        ).collect()
        == []
    )


def test_rejects_all_zero_schedule(spark):
    recipe_df = _create_recipe_df(spark, "('a', 1, array(0D, 0D))")
    with pytest.raises(ValueError, match="not all 0"):
        plan_curriculum(_create_sized_documents(spark, ["w"], source=["a"]), recipe_df)
