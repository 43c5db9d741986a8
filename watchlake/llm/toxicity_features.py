"""Dense feature extraction for text toxicity scoring.

Texts are tokenised into lower-cased runs of letters, with leetspeak digits and symbols normalised
to the letters they replace. Words are matched by *stems*: 3- to 8-character prefixes of the word
plus a trailing space. A stem therefore matches a word's inflections, or one short word exactly.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from watchlake.llm import arrays

FEATURES = (
    "insult_density",
    "lexicon_density",
    "lexicon_weight_density",
    "lexicon_peak_weight",
    "strong_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Common English insults, matched independently of the learned lexicon.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumb",
    "fool",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "eres",
)
# Leetspeak substitutions used to evade filters.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

SHORTEST_STEM, LONGEST_STEM = 3, 8
# A stem with this weight multiplies the odds of toxicity by about 50.
_STRONG_WEIGHT = 4.0

Lexicon = Mapping[str, float]


class TokenisedTexts:
    """A tokenised batch of texts, exposing each word's parent text index and stem hashes."""

    def __init__(self, texts: pa.Array) -> None:
        padded = [f" {text} " for text in arrays.to_python_strings(texts)]
        self._bounds = arrays.lengths_to_offsets([len(text) for text in padded])
        self._points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._present = [
            chr(code_point) for code_point in np.flatnonzero(np.bincount(self._points))
        ]

        is_letter = self._lookup(str.isalpha, bool)
        is_substitute = self._lookup(CHAR_SUBSTITUTIONS.__contains__, bool)
        is_obfuscated = is_substitute & np.roll(is_letter, -1)
        is_obfuscated |= (
            is_substitute & np.roll(is_obfuscated, -1) & np.roll(is_letter, 1)
        )
        word_bounds = np.flatnonzero(np.diff(is_letter | is_obfuscated)) + 1
        self._starts = word_bounds[::2]
        self._lengths = word_bounds[1::2] - word_bounds[::2]
        self._plain = self._lookup(_normalise_code_point, np.uint32)
        self._plain[word_bounds[1::2]] = ord(" ")

        self.counts = np.diff(np.searchsorted(self._starts, self._bounds))
        self.owner = arrays.parent_indices(self.counts)
        self.letters, self.disguises = self._per_text(is_letter), self._per_text(
            is_obfuscated
        )

    def count_characters(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the characters in each text that satisfy `predicate`."""
        return self._per_text(self._lookup(predicate, bool))

    def stems(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, word indices, stem hashes) per stem length, skipping too-short words."""
        word_indices = np.arange(len(self._starts))
        hashes = np.zeros(len(self._starts), np.uint64)
        for length in range(1, LONGEST_STEM + 1):
            is_long_enough = self._lengths[word_indices] >= length - 1
            word_indices = word_indices[is_long_enough]
            last_code_points = self._plain[self._starts[word_indices] + (length - 1)]
            hashes = (hashes[is_long_enough] + last_code_points) * arrays.GOLDEN_GAMMA
            if length >= SHORTEST_STEM:
                yield length, word_indices, hashes

    def is_first_use(self) -> np.ndarray:
        """Flag each word's first occurrence per text, comparing words by character bigram hash."""
        bigram_hashes = arrays.mix64(
            self._plain[:-1].astype(np.uint64) << np.uint64(32) | self._plain[1:]
        )
        prefix_sums = np.cumsum(bigram_hashes)
        hashes = (
            prefix_sums[self._starts + self._lengths - 1]
            - prefix_sums[self._starts - 1]
        )
        is_first = np.zeros(len(hashes), bool)
        is_first[
            np.unique(hashes + self.owner.view(np.uint64), return_index=True)[1]
        ] = True
        return is_first

    def spell(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Return the selected words' stems of the given length as strings."""
        return (
            self._plain[self._starts[word_indices, None] + np.arange(length)]
            .view(f"U{length}")
            .ravel()
        )

    def _lookup(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        table = np.zeros(ord(self._present[-1]) + 1, dtype)
        table[[ord(char) for char in self._present]] = [
            func(char) for char in self._present
        ]
        return table[self._points]

    def _per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self._bounds[:-1], dtype=np.int64)


class Featuriser:
    """Extracts `FEATURES` from texts using a lexicon that maps stems to log odds ratios."""

    def __init__(self, lexicon: Lexicon) -> None:
        insults, second_person = (
            {f"{word} "[:LONGEST_STEM] for word in words}
            for words in (INSULTS, SECOND_PERSON)
        )
        stems = sorted({*lexicon, *insults, *second_person}, key=_hash_stem)
        self._hashes = np.array([_hash_stem(stem) for stem in stems], np.uint64)
        self._values = np.array(
            [
                (lexicon.get(stem, 0.0), stem in insults, stem in second_person)
                for stem in stems
            ]
        )
        # Prefilter on the top 16 hash bits to reject most stems without a binary search.
        self._is_possible = np.zeros(1 << 16, bool)
        self._is_possible[self._hashes >> np.uint64(48)] = True

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, with all zeros for null or empty texts."""
        return np.concatenate(
            [
                self._of(TokenisedTexts(texts[batch]))
                for batch in arrays.iter_text_slices(texts)
            ]
        )

    def _of(self, tokens: TokenisedTexts) -> np.ndarray:
        weight, is_insult, is_second_person = self._match(tokens).T

        def mean_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.owner, values, len(tokens.counts)) / np.maximum(
                tokens.counts, 1
            )

        def max_per_text(word_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(tokens.counts))
            np.maximum.at(maxima, tokens.owner[word_indices], values)
            return maxima

        is_strong = weight >= _STRONG_WEIGHT
        offensive_indices = np.flatnonzero(is_strong + is_insult)
        weighted_indices = np.flatnonzero(weight)
        letter_counts = np.maximum(tokens.letters, 1)
        columns = (
            mean_per_text(is_insult),
            mean_per_text(weight > 0),
            mean_per_text(weight),
            max_per_text(weighted_indices, weight[weighted_indices]),
            mean_per_text(is_strong),
            mean_per_text(is_second_person),
            max_per_text(
                offensive_indices,
                _proximity_to_marked_words(
                    offensive_indices, np.flatnonzero(is_second_person), tokens.owner
                ),
            ),
            tokens.count_characters(str.isupper) / letter_counts,
            tokens.count_characters(lambda sign: not (sign.isalnum() or sign.isspace()))
            / letter_counts,
            tokens.count_characters("!?".__contains__) / letter_counts,
            tokens.disguises / letter_counts,
            np.log1p(tokens.counts),
        )
        return np.stack(columns, axis=1)

    def _match(self, tokens: TokenisedTexts) -> np.ndarray:
        """Return each word's maximum weight and flags across all entries that prefix it."""
        values = np.zeros((len(tokens.owner), self._values.shape[1]))
        for _, word_indices, hashes in tokens.stems():
            candidates = np.flatnonzero(
                self._is_possible[(hashes >> np.uint64(48)).view(np.int64)]
            )
            entry_indices = np.searchsorted(self._hashes[:-1], hashes[candidates])
            is_match = self._hashes[entry_indices] == hashes[candidates]
            matched = word_indices[candidates[is_match]]
            values[matched] = np.maximum(
                values[matched], self._values[entry_indices[is_match]]
            )
        return values


def stem_frequencies(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """Yield the document frequency (`texts`) and matching word count (`words`) of each `stem`.

    Words are deduplicated within each text. The counts are partial and must be summed by stem.
    """
    for batch in arrays.iter_text_slices(texts):
        tokens = TokenisedTexts(texts[batch])
        is_first = tokens.is_first_use()
        for length, word_indices, hashes in tokens.stems():
            first_occurrences = np.flatnonzero(is_first[word_indices])
            order = first_occurrences[
                np.argsort(hashes[first_occurrences], kind="stable")
            ]
            starts, counts = arrays.runs(hashes[order])
            text_starts = arrays.runs(hashes[order], tokens.owner[word_indices[order]])[
                0
            ]
            yield {
                "stem": tokens.spell(word_indices[order[starts]], length),
                "words": counts,
                "texts": np.diff(
                    np.searchsorted(text_starts, starts), append=len(text_starts)
                ),
            }


def _proximity_to_marked_words(
    word_indices: np.ndarray, marked_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest marked word in its text, or 0 if none."""
    if len(marked_indices) == 0:
        return np.zeros(len(word_indices))
    insertion_points = np.searchsorted(marked_indices, word_indices)
    neighbours = marked_indices[
        np.clip([insertion_points - 1, insertion_points], 0, len(marked_indices) - 1)
    ]
    return (
        (text_indices[neighbours] == text_indices[word_indices])
        / np.maximum(abs(neighbours - word_indices), 1)
    ).max(axis=0)


def _normalise_code_point(sign: str) -> int:
    return ord(CHAR_SUBSTITUTIONS.get(sign, sign.lower()[0]))


def _hash_stem(stem: str) -> int:
    hash_value = 0
    for char in stem:
        hash_value = (hash_value + ord(char)) * int(arrays.GOLDEN_GAMMA) % 2**64
    return hash_value
