"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
but the last preserve the input schema. The first stage filters out null and empty texts, and
every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from watchlake.llm.columns import (
    unnest_columns,
    nest_columns,
    with_row_order,
    word_count,
)
from watchlake.llm.curriculum import plan_curriculum, build_training_order
from watchlake.llm.inputs import read_documents
from watchlake.llm.jaccard_join import drop_near_duplicates
from watchlake.llm.language import identify_languages, is_recognised, learn_profiles
from watchlake.llm.packing import pack_sequences
from watchlake.llm.recipes import build_tiered_recipe
from watchlake.llm.secret_scan import scan_secrets
from watchlake.sources.scratch import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or whose language is unknown or ambiguous.

    Language profiles are trained on rows with a `lang` label; without any, the result is empty.
    """
    classified_df = identify_languages(
        nest_columns(docs, text=col("text")), learn_profiles(docs)
    )
    return unnest_columns(classified_df.filter(is_recognised()))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, and update `n_chars` where the text changed."""
    scanned_df = scan_secrets(nest_columns(docs, text=col("text")))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    return unnest_columns(scanned_df.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, each sampled 0 to 3 times to match the source mix."""
    sized_df = nest_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unnest_columns(
        build_training_order(plan_curriculum(sized_df, build_tiered_recipe(docs)))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document occurrence, with its position in a sequence.

    Sequence IDs follow the input order, so reading by ID preserves the curriculum order.
    """
    sized_df = with_row_order(docs, "turn").select(
        "doc_id", "turn", word_count("text").alias("size")
    )
    return pack_sequences(sized_df, order="turn")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.save(stage(spark, docs, sf_dir), *previous_outputs)
            previous_outputs = [docs]
        return workspace.result(docs)
