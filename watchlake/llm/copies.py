"""Exact deduplication, so that operators process each distinct text only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, monotonically_increasing_id

from watchlake.llm.columns import text_digest


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `text` with `copies`, the `aggregates`, `digest` and a compact `text_id`.

    Duplicates are aggregated map-side, so even a hot key shuffles only one row per task. The IDs
    are nondeterministic: materialize the result to a table before using them.
    """
    return (
        df.groupBy("text")
        .agg(count("*").alias("copies"), *aggregates)
        .withColumns(
            {"digest": text_digest("text"), "text_id": monotonically_increasing_id()}
        )
    )
