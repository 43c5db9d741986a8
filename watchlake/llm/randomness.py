"""Statistical randomness tests for tokens, implemented as Spark column expressions.

Each token is assigned the smallest encoding that matches it. Its characters are tested for
uniformity (chi-squared, per character and per character class), for runs above and below the
alphabet's midpoint, and for serial correlation.

Failing to reject randomness is weak evidence for a short token. The statistics are therefore also
summed and tested against the opposite hypothesis: that the token is natural text, for which the
excess over the random baseline grows with length. The resulting `score` is a z-score under that
hypothesis; lower scores are stronger evidence of a randomly generated value.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    cbrt,
    coalesce,
    get,
    greatest,
    lit,
    position,
    regexp_count,
    regexp_like,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from watchlake.llm.columns import let

_ALPHANUMERIC_CHARS = digits + ascii_uppercase + ascii_lowercase

# (name, pattern, alphabet) of each encoding, smallest first. Single-case tokens without digits
# are rarely base32 or base36, so they fall through to base62, where they fail the tests.
ENCODINGS = (
    ("decimal", "[0-9]+", digits),
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base62", "[0-9A-Za-z]+", _ALPHANUMERIC_CHARS),
    ("base64", "[0-9A-Za-z+/]+", "+/" + _ALPHANUMERIC_CHARS),
    ("base64url", "[0-9A-Za-z_-]+", "-_" + _ALPHANUMERIC_CHARS),
    ("mixed", ".+", "+/-_" + _ALPHANUMERIC_CHARS),
)

# Character classes for the pooled test: vowels, uppercase and lowercase consonants, non-letters.
_CHAR_CLASSES = ("[AEIOUaeiou]", "[A-Z&&[^AEIOU]]", "[a-z&&[^aeiou]]", "[^A-Za-z]")

# Minimum expected per-character excess of the summed statistics for natural text. English in
# base62 reaches this on the uniformity test alone, since two letters match 1 time in 20.
_TEXT_EXCESS = 2.0


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of `encoding`, `worst` and `score` for a token of two or more characters.

    `worst` is the largest deviation from randomness in any single test, as a z-score.
    """
    encoding = coalesce(
        *(
            when(token.rlike(f"^{pattern}$"), array(lit(name), lit(alphabet)))
            for name, pattern, alphabet in ENCODINGS
        )
    )
    return let(
        encoding,
        lambda detected: let(
            compute_test_statistics(token, detected[1]),
            lambda stats: _score_randomness(stats, F.length(token), detected[0]),
        ),
    )


def compute_test_statistics(token: Column, alphabet: Column) -> Column:
    """Compute both chi-squared statistics, their degrees of freedom, and runs/serial z-scores."""
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda char: length - F.length(replace(token, char))
    )
    uniformity = (
        _array_sum(transform(counts, lambda count: count * count))
        * alphabet_size
        / length
        - length
    )

    char_classes = F.filter(
        lit(list(_CHAR_CLASSES)), lambda pattern: regexp_like(alphabet, pattern)
    )
    pooled_terms = transform(
        char_classes,
        lambda pattern: F.pow(regexp_count(token, pattern), 2)
        / regexp_count(alphabet, pattern),
    )

    centred = transform(
        split(token, ""),
        lambda char: position(char, alphabet) - (alphabet_size + 1) / 2,
    )
    adjacent_products = let(
        centred,
        lambda values: array_compact(
            transform(values, lambda x, i: x * get(values, i + 1))
        ),
    )
    std_dev = sqrt(length - 1)
    return let(
        adjacent_products,
        lambda products: struct(
            uniformity.alias("uniformity"),
            (alphabet_size - 1).alias("freedom"),
            (_array_sum(pooled_terms) * alphabet_size / length - length).alias(
                "pooled"
            ),
            (size(char_classes) - 1).alias("pooled_freedom"),
            (-_array_sum(transform(products, lambda x: signum(x))) / std_dev).alias(
                "runs"
            ),
            (
                _array_sum(products)
                * 12
                / (alphabet_size * alphabet_size - 1)
                / std_dev
            ).alias("serial"),
        ),
    )


def _score_randomness(stats: Column, length: Column, encoding: Column) -> Column:
    worst_z_score = greatest(
        _wilson_hilferty_z_score(stats["uniformity"], stats["freedom"]),
        _wilson_hilferty_z_score(
            stats["pooled"], greatest(stats["pooled_freedom"], lit(1))
        ),
        F.abs(stats["runs"]),
        F.abs(stats["serial"]),
    )
    total = (
        stats["uniformity"]
        + stats["pooled"]
        + stats["runs"] ** 2
        + stats["serial"] ** 2
    )
    noncentrality = length * _TEXT_EXCESS
    mean = stats["freedom"] + stats["pooled_freedom"] + 2 + noncentrality
    # Patnaik's approximation of a non-central chi-squared by a scaled central one.
    scale = (mean + noncentrality) / mean
    score = _wilson_hilferty_z_score(total / scale, mean / scale)
    return struct(
        encoding.alias("encoding"), worst_z_score.alias("worst"), score.alias("score")
    )


def _wilson_hilferty_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared value to a z-score using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
