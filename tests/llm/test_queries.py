"""Query and pipeline integration tests, using reference SQL if possible or accuracy thresholds."""

import zlib

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import collect_by_id, create_documents_df, generate_text
from watchlake.llm import queries
from watchlake.sources.scratch import materialize
from watchlake.sql_files import load_sql


def _join_source_table(result_df, data_dir, table):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{table}.parquet"))
    )


def _hash_buckets(ids, num_buckets):
    return ids.map(lambda key: zlib.crc32(str(key).encode()) % num_buckets)


def test_credential_counts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(load_sql("llm", "credential_counts"))
        result_df = queries.secret_spans(spark, sample_dir).select(*expected.columns)
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def test_language_id_accuracy_on_held_out_set(spark, sample_dir):
    predictions = _join_source_table(
        queries.language_id(spark, sample_dir), sample_dir, "documents"
    )
    assert (predictions.held_out == (_hash_buckets(predictions.doc_id, 4) == 2)).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, large_dir):
    predictions = _join_source_table(
        queries.toxicity_scores(spark, large_dir), large_dir, "labels"
    )
    assert (predictions.held_out == (_hash_buckets(predictions.doc_id, 5) == 0)).all()
    held_out = predictions[predictions.held_out]
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_each_pipeline_stage_produces_expected_output(spark):
    # The password is synthetic test data.
    texts = [generate_text(n, 60, "aeinrst") for n in range(30)]
    texts += [texts[0], texts[1] + " art", None, "", "12 34", "ωμέγα"]
    texts.append(texts[2][::-1] + " password=hunter2")
    docs = create_documents_df(
        spark, texts, lang=["xx"] * 37, source=["b"] * 25 + ["a"] * 12, score=["x"] * 37
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_by_id(docs))
    filtered, deduplicated, redacted, mixed = stage_outputs

    assert [row.doc_id for row in filtered] == [*range(32), 36]
    assert [row.doc_id for row in deduplicated] == [*range(30), 36]
    assert redacted[:-1] == deduplicated[:-1]
    assert redacted[-1].text.endswith(" [REDACTED]")
    assert redacted[-1].n_chars == len(redacted[-1].text)
    assert [row.doc_id for row in mixed if row.source == "a"] == sorted(
        [*range(25, 30), 36] * 3
    )
    assert sum(row.source == "b" for row in mixed) == 13
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "").select(
        "doc_id", "length"
    )
    assert_same_rows(
        collect_sorted_rows(chunks_df),
        [(row.doc_id, len(row.text.split())) for row in mixed],
    )


def test_packed_sequences_follow_document_write_order(spark):
    text_expr = "repeat('word ', int(1 + id * 37 % 1100)) AS text"
    # Padding makes later files larger, and Spark reads larger files first.
    padding_expr = "transform(sequence(0, id DIV 50), n -> xxhash64(id, n)) AS filler"
    docs = materialize(
        spark.range(0, 3_000, 1, 6).selectExpr(
            "2999 - id AS doc_id", text_expr, padding_expr
        )
    )
    chunks = corpus_pipeline.pack_documents(spark, docs, "").toArrow().to_pandas()
    assert sorted(chunks.doc_id) == list(range(3_000))
    input_positions = 2_999 - chunks.sort_values(["sequence_id", "offset"]).doc_id
    assert (
        max(
            abs(input_pos - output_pos)
            for output_pos, input_pos in enumerate(input_positions)
        )
        < 300
    )
    sequences = chunks.groupby("sequence_id")
    assert (sequences.length.sum() == sequences.filled.first()).all()
    assert 0.97 < chunks.length.sum() / sequences.capacity.first().sum() <= 1


@pytest.mark.parametrize("hand_over", [materialize, lambda docs: docs])
def test_packed_sequences_follow_mixing_schedules(spark, hand_over):
    docs = materialize(
        spark.range(3_000).selectExpr(
            "id AS doc_id", "string(id % 3) AS source", "repeat('word ', 500) AS text"
        )
    )
    mixed_df = hand_over(corpus_pipeline.mix_sources(spark, docs, ""))
    chunks = corpus_pipeline.pack_documents(spark, mixed_df, "").toArrow().to_pandas()
    is_late_source = (chunks.sort_values("sequence_id").doc_id % 3 == 2).to_numpy()
    assert is_late_source[-600:].mean() > 4 * is_late_source[:600].mean()


def test_pipeline_returns_no_rows_for_empty_corpus(spark, sample_dir, tmp_path):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    documents_df.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
