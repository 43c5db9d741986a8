"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle (1994), "N-Gram-Based Text Categorization". A profile lists a text's
most frequent n-grams in rank order. The out-of-place distance from a document to a language is
the sum of the differences between each document n-gram's ranks in the two profiles.

N-grams have one to three characters and are extracted from lowercased runs of letters, padded
with a space on each side. Frequency ties are broken alphabetically.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, sort_array, struct

from watchlake.llm import arrays
from watchlake.llm.columns import unnest_columns, nest_columns
from watchlake.operators.ranking import top_k

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# An n-gram is packed as three 21-bit code points, right-padded with zeros.
_SHIFTS = (42, 21, 0)
_CODE_POINT_MASK = (1 << 21) - 1
_PADDING, _BLANK = 0, 1
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    documents: DataFrame, text: str = "text", language: str = "lang", size: int = 1_000
) -> dict[str, list[str]]:
    """Return each language's `size` most frequent n-grams, counted over all its texts in full.

    Rows with no language or no letters are ignored, and duplicate rows are each counted. Only the
    profiles are collected to the driver. Raises ValueError if there are more than `MAX_LANGUAGES`.
    """
    labelled_df = documents.select(
        col(text).alias("text"), col(language).alias("language")
    )
    counts_df = (
        labelled_df.dropna()
        .mapInArrow(_count_ngrams_by_language, "language string, gram long, uses long")
        .groupBy("language", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    ranked_ngrams = sort_array(collect_list(struct("place", "gram")))["gram"]
    profiles = (
        top_k(counts_df, ["language"], [desc("uses"), "gram"], size)
        .groupBy("language")
        .agg(ranked_ngrams)
        .orderBy("language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{language} holds more than {MAX_LANGUAGES} languages")
    return {name: [_decode_ngram(gram) for gram in ngrams] for name, ngrams in profiles}


def identify_languages(
    documents: DataFrame, profiles: Profiles, text: str = "text", size: int = 300
) -> DataFrame:
    """Add `lang_pred`, `score` and `margin`, based on the top `size` n-grams of each text.

    `score` is 1 - distance / maximum distance, and `margin` is the difference between the top two
    scores. Ties go to the first language by name. Texts that are null or have no letters get `und`
    with zero score and margin, as do all texts if `profiles` is empty. No shuffle is required.
    """
    classifier = _LanguageClassifier(profiles, size)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                classifier.verdicts(texts[chunk])
                for chunk in arrays.iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    predictions_df = nest_columns(
        documents, verdict=predict_language.asNondeterministic()(text)
    )
    return unnest_columns(
        predictions_df.select("row", "verdict.*"), "lang_pred", "score", "margin"
    )


def is_recognised(min_score: float = 0.3, min_margin: float = 0.01) -> Column:
    """Check whether a language prediction meets both the score and margin thresholds."""
    return (col("score") >= min_score) & (col("margin") >= min_margin)


class _LanguageClassifier:
    """Classifies texts by out-of-place distance to profiles stored as sorted lookup tables."""

    def __init__(self, profiles: Profiles, document_size: int) -> None:
        self._names = sorted(profiles)
        self._document_size = document_size
        self._penalty = max([document_size, *map(len, profiles.values())])
        self._tables = []
        for name in self._names:
            ngrams = np.array(
                [*map(_encode_ngram, profiles[name]), np.iinfo(np.int64).max]
            )
            ranks = np.argsort(ngrams)
            self._tables.append((ngrams[ranks], ranks))

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score and margin for each text."""
        text_idx, ngrams, ranks = self._document_profiles(texts)
        max_distance = np.bincount(text_idx, minlength=len(texts)) * self._penalty
        vocabulary, vocab_idx = np.unique(ngrams, return_inverse=True)
        # Pad with two rows of zeros so that a best and second-best score always exist.
        scores = np.zeros((len(self._names) + 2, len(texts)))
        for row, (profile_ngrams, profile_ranks) in enumerate(self._tables):
            positions = np.searchsorted(profile_ngrams, vocabulary)[vocab_idx]
            distances = abs(profile_ranks[positions] - ranks)
            distances[profile_ngrams[positions] != ngrams] = self._penalty
            scores[row] = (
                max_distance - np.bincount(text_idx, distances, len(texts))
            ) / np.maximum(max_distance, 1)
        best_idx = np.where(max_distance > 0, scores.argmax(axis=0), len(self._names))
        second_best, best = np.sort(scores, axis=0)[-2:]
        names = pa.array([*self._names, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [names, best, best - second_best], ["lang_pred", "score", "margin"]
        )

    def _document_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_idx, ngrams, counts = _count_ngrams(arrays.to_python_strings(texts))
        order = np.argsort((text_idx << 32) - counts, kind="stable")
        ranks = arrays.concat_ranges(0, arrays.runs(text_idx)[1])
        is_top_k = ranks < self._document_size
        return text_idx[is_top_k], ngrams[order[is_top_k]], ranks[is_top_k]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in arrays.iter_text_slices(texts):
                _, ngrams, counts = _count_ngrams(
                    [" ".join(arrays.to_python_strings(texts[chunk]))]
                )
                columns = {
                    "language": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "uses": counts,
                }
                yield pa.record_batch(columns)


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, n-gram, count) arrays, sorted by text index and n-gram.

    Letters get dense IDs so that both keys pack into one integer and a single sort suffices.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        point for point in unique_points if unicodedata.category(chr(point))[0] == "L"
    ]
    alphabet = np.array([_PADDING, ord(" "), *letters])
    base = len(alphabet)
    dtype = np.int32 if len(texts) * base**3 < 2**31 else np.int64
    symbol_lookup = np.full(unique_points[-1] + 1, _BLANK, dtype)
    symbol_lookup[alphabet[2:]] = np.arange(2, base)

    symbols = symbol_lookup[code_points]
    is_letter = symbols != _BLANK
    text_idx = np.repeat(
        np.arange(len(texts), dtype=dtype), [len(text) for text in padded]
    )
    unigrams = (text_idx * base + symbols) * base**2
    bigrams = unigrams[:-1] + symbols[1:] * base
    trigrams = bigrams[:-1] + symbols[2:]
    keys = np.concatenate(
        (
            unigrams[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        )
    )
    keys.sort()
    starts, counts = arrays.runs(keys)
    text_idx, *digits = np.unravel_index(keys[starts], (len(texts), base, base, base))
    ngrams = sum(
        alphabet[digit] << shift for digit, shift in zip(digits, _SHIFTS, strict=True)
    )
    return text_idx, ngrams, counts


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(gram, _SHIFTS, strict=False)
    )


def _decode_ngram(gram: int) -> str:
    return "".join(chr(gram >> shift & _CODE_POINT_MASK) for shift in _SHIFTS).rstrip(
        chr(_PADDING)
    )
