"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, get

from watchlake.llm.columns import word_count
from watchlake.llm.curriculum import plan_curriculum
from watchlake.llm.inputs import read_documents, read_embeddings, read_labels
from watchlake.llm.jaccard_join import jaccard_join
from watchlake.llm.language import identify_languages, learn_profiles
from watchlake.llm.neighbour_graph import build_graph, search
from watchlake.llm.packing import pack_sequences
from watchlake.llm.personal_data import PII_DETECTORS, find_sensitive_terms, sanitise
from watchlake.llm.recipes import build_tiered_recipe
from watchlake.llm.repeats import remove_repeated_substrings
from watchlake.llm.secret_scan import CREDENTIAL_DETECTORS, scan_secrets
from watchlake.llm.spans import span_report_columns
from watchlake.llm.toxicity import fit_toxicity, score_toxicity
from watchlake.llm.vector_duplicates import link_near_duplicates
from watchlake.sources.scratch import materialize


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarise the result per document."""
    return remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: direct identifiers and the terms that disclose them."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    sanitised = sanitise(documents, find_sensitive_terms(documents))
    return sanitised.select("doc_id", *span_report_columns(col("spans"), PII_DETECTORS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans that match a known credential format or test as random."""
    scanned = scan_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.select(
        "doc_id", *span_report_columns(col("spans"), CREDENTIAL_DETECTORS)
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (5-word shingles, Jaccard >= 0.8)."""
    clusters = jaccard_join(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 words."""
    documents = read_documents(spark, data_dir)
    return pack_sequences(documents.select("doc_id", word_count("text").alias("size")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and find the connected components."""
    return link_near_duplicates(read_embeddings(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples per document, ordered by first appearance.

    Sources are weighted 5, 2 and 1 in turn and share a budget equal to the corpus word count. Each
    document is sampled at most three times.
    """
    documents = read_documents(spark, data_dir)
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return (
        plan_curriculum(doc_sizes, build_tiered_recipe(doc_sizes))
        .withColumn("first_position", get("positions", 0))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_position",
        )
        .orderBy(asc_nulls_last("first_position"), "doc_id")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles trained with 25% of the corpus held out."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = learn_profiles(documents.filter("NOT held_out"))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), profiles
    )
    return predictions.drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find five approximate nearest neighbours per id divisible by 50."""
    embeddings = read_embeddings(spark, data_dir)
    return search(build_graph(embeddings), embeddings.filter("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, using a model trained with 20% of the labels held out."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity(documents, read_labels(spark, data_dir).filter(~is_held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns it to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
