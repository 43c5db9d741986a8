"""Secret detection for known credential patterns and other statistically random tokens.

A corpus contains so many long tokens that some pass the `randomness` tests by chance. The
Benjamini-Hochberg procedure therefore sets a separate score threshold for each encoding and length
bucket. The threshold is stricter where most tokens are natural text.

Uses only built-in Spark functions and never shuffles document text.
"""

from itertools import accumulate, chain, groupby
from statistics import NormalDist
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    create_map,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
)

from watchlake.llm.columns import unnest_columns, nest_columns, let, null_to_empty
from watchlake.llm.randomness import run_randomness_tests
from watchlake.llm.spans import (
    Detector,
    combine_sorted_spans,
    replace_spans,
    add_uncovered_spans,
    drop_matched_text,
)

REDACTED = "[REDACTED]"

# These patterns run at every character of the corpus. The lookahead skips the five keywords at
# most positions. Characters are listed explicitly because Java checks them with one table lookup,
# whereas it tests ranges sequentially.
_TOKEN_PATTERN = f"[{ascii_letters}{digits}+/_-]{{16,}}"
_HEX_PATTERN = "[0123456789abcdef]{24,}"
_ASSIGNMENT_PATTERN = (
    r"""(?i)(?=[psta][aeop])(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]++)"
)

CREDENTIAL_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    Detector("hex", _HEX_PATTERN),
)

# Plain words and tokens below this length are mostly natural text and far outnumber the rest.
# They get their own strata so they do not tighten the threshold for easily detected keys.
_WORD_PATTERN = "^(?:[A-Z]?[a-z]+|[A-Z]+)$"
_LONG_TOKEN_LENGTH = 20

# Scores are binned to bound the data collected to the driver, regardless of corpus size.
_LEVELS_PER_SCORE_UNIT = 20
_SCORE_RANGE = 10


def compute_fdr_thresholds(
    documents: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    max_z_score: float = 3.5,
) -> dict[str, int]:
    """Return the highest significant score level for each token stratum that has one.

    Each distinct token of 16 or more characters is tested once, so heavily duplicated tokens do
    not skew the thresholds. A token whose z-score exceeds `max_z_score` in any single test counts
    towards the number of tests but is never flagged as random.
    """
    tokens_df = documents.select(
        explode(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
    ).toDF("token")
    histogram = (
        tokens_df.distinct()
        .select(inline(array(_score_token(col("token"), max_z_score))))
        .groupBy("stratum", "level")
        .count()
        .collect()
    )
    thresholds = {}
    for stratum, rows in groupby(sorted(histogram), key=lambda row: row.stratum):
        _, levels, counts = zip(*rows, strict=True)
        for level, cumulative_count in zip(levels, accumulate(counts), strict=True):
            expected_false_positives = NormalDist().cdf(
                level / _LEVELS_PER_SCORE_UNIT
            ) * sum(counts)
            if expected_false_positives <= false_discovery_rate * cumulative_count:
                thresholds[stratum] = level
    return thresholds


def scan_secrets(
    documents: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.05,
    max_z_score: float = 3.5,
) -> DataFrame:
    """Detect secrets and add their `spans` and the `redacted` text.

    A span's kind comes from `CREDENTIAL_DETECTORS`, or is `random` for a token that meets its
    threshold from `compute_fdr_thresholds` and is not contained in a credential span. Null or empty
    text has no spans and is unchanged, and identical texts get identical results. Texts and tokens
    are never truncated.
    """
    thresholds = compute_fdr_thresholds(
        documents, text, false_discovery_rate, max_z_score
    )
    threshold_map = create_map(*map(lit, chain(*thresholds.items()))).cast(
        "map<string,int>"
    )

    def is_random_token(token: Column) -> Column:
        return let(
            _score_token(token, max_z_score),
            lambda score: score["level"]
            <= try_element_at(threshold_map, score["stratum"]),
        )

    text_col = col("row")[text]
    credential_spans = combine_sorted_spans(
        [detector.find(null_to_empty(text_col)) for detector in CREDENTIAL_DETECTORS]
    )
    random_spans = Detector("random", _TOKEN_PATTERN, is_random_token).find(
        null_to_empty(text_col)
    )
    annotated_df = nest_columns(documents).withColumn(
        "found", add_uncovered_spans(credential_spans, random_spans)
    )
    redacted = replace_spans(text_col, col("found"), lambda span: lit(REDACTED))
    return unnest_columns(
        annotated_df, spans=drop_matched_text(col("found")), redacted=redacted
    )


def _score_token(token: Column, max_z_score: float) -> Column:
    """Return a token's `stratum` (kind and log2 length bucket) and `level` (binned score)."""
    log2_bucket = length(F.bin(length(token))).cast("string")
    length_bucket = when(length(token) < _LONG_TOKEN_LENGTH, "short").otherwise(
        log2_bucket
    )

    def bin_result(result: Column) -> Column:
        score = when(result["worst"] <= max_z_score, result["score"])
        clamped_score = greatest(least(score, lit(_SCORE_RANGE)), lit(-_SCORE_RANGE))
        kind = when(
            token.rlike(_WORD_PATTERN) & (result["encoding"] == "base62"), "word"
        )
        return struct(
            concat_ws("/", kind.otherwise(result["encoding"]), length_bucket).alias(
                "stratum"
            ),
            ceil(clamped_score * _LEVELS_PER_SCORE_UNIT).alias("level"),
        )

    return let(run_randomness_tests(token), bin_result)
