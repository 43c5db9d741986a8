"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from watchlake.llm import arrays

_VALUES_PER_CHECK = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of `words`-word shingles is at least
    `threshold`. The number of LSH bands is chosen so that a pair exactly at the threshold shares
    no band of `band_size` MinHash values with probability at most `tolerance`. A candidate is
    pruned once its posterior probability of reaching the threshold is below `tolerance`.
    """

    threshold: float = 0.8
    words: int = 5
    tolerance: float = 1e-6
    band_size: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_size)
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The pruning steps, as (signature slice, minimum cumulative matches to keep a pair)."""
        num_hashes = self.bands * self.band_size
        steps = []
        for start in range(0, num_hashes, _VALUES_PER_CHECK):
            end = min(num_hashes, start + _VALUES_PER_CHECK)
            passing_counts = (
                m for m in range(end) if self.posterior(m, end) >= self.tolerance
            )
            steps.append((slice(start, end), next(passing_counts, end)))
        return steps

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) given `matches` among `num_compared` MinHash values.

        Under a uniform prior the similarity has a Beta posterior, whose tail is a binomial sum.
        """
        trials = num_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
            for k in range(matches + 1)
        )


class ShingledTexts:
    """64-bit shingle hashes, MinHash signatures and LSH band keys for a batch of texts.

    Texts are lowercased and split on ASCII whitespace, and must each contain at least one word.
    A text shorter than the shingle size produces a single shingle of all its words.
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        hashed_chunks = [
            _hash_shingles(texts[chunk], similarity.words)
            for chunk in arrays.iter_text_slices(texts)
        ]
        num_hashes = similarity.bands * similarity.band_size
        self.shingles, self.counts = map(
            np.concatenate, zip(*hashed_chunks, strict=True)
        )
        self.signatures = np.concatenate(
            [_compute_minhash_signatures(*chunk, num_hashes) for chunk in hashed_chunks]
        )
        self.band_keys = (
            np.arange(similarity.bands, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        for offset in range(similarity.band_size):
            values = self.signatures[:, offset :: similarity.band_size]
            self.band_keys = arrays.mix64(self.band_keys + values)

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as dense batch-wide IDs, and the count per text."""
        vocabulary, shingle_ids = np.unique(self.shingles, return_inverse=True)
        pair_keys = np.sort(
            arrays.parent_indices(self.counts) * len(vocabulary) + shingle_ids
        )
        text_indices, distinct_ids = np.divmod(
            pair_keys[arrays.runs(pair_keys)[0]], len(vocabulary)
        )
        return distinct_ids, np.bincount(text_indices)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = arrays.lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = hashes
    shingle_hashes = padded
    for offset in range(1, shingle_size):
        shingle_hashes = arrays.mix64(shingle_hashes[:-1]) + padded[offset:]
    counts = np.maximum(word_counts - shingle_size + 1, 1)
    return shingle_hashes[arrays.concat_ranges(starts[:-1], counts)], counts


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercased = [f"{text.lower()} " for text in arrays.to_python_strings(texts)]
    data, offsets = arrays.flatten_bytes(pa.array(lowercased))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    indexed_bytes = (arrays.concat_ranges(1, lengths) << 8 | data[is_word_byte]).view(
        np.uint64
    )
    hashes = np.add.reduceat(
        arrays.mix64(indexed_bytes), arrays.lengths_to_offsets(lengths)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _compute_minhash_signatures(
    shingles: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    values = (arrays.mix64(shingles) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    factors = arrays.mix64(np.arange(1, size + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    starts = arrays.lengths_to_offsets(counts)[:-1]
    return np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in factors], axis=1
    )
