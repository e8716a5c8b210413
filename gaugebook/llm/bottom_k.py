"""Word shingling, bottom-k sketches and near-duplicate matching of documents within a single task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugebook.llm.arrays import (
    to_binary_array,
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    mix64,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their shingle sets reaches ``threshold``.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than ``shingle_words``
    words forms one shingle. A sketch keeps the ``sketch_size`` smallest hashes of a set. The false negative rate of
    the sketch comparison is below ``miss_rate``, and is zero for sets that fit in a sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_matches < 1
        ):
            raise ValueError(
                "Shingles need a word, and a threshold lies in (0, 1]; a low one needs a large sketch"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold)).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def min_matches(self) -> int:
        """The minimum overlap of a matching pair in a full union sketch, with probability >= 1 - ``miss_rate``."""
        k, p = self.sketch_size, Fraction(*self.ratio)
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return next(
            n
            for n, probability in enumerate(binomial_cdf)
            if probability > self.miss_rate
        )

    def required_overlap(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the minimum number of union sketch values that a set of each size must share with a match."""
        numerator, denominator = self.ratio
        min_shared = -(-n_shingles * numerator // denominator)
        max_unshared = n_shingles * (denominator - numerator) // numerator
        return np.minimum(
            min_shared, np.maximum(self.min_matches, self.sketch_size - max_unshared)
        )


class Shingles:
    """Word shingles for a batch of texts, in text order and including duplicates."""

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        n_words = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
        n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)

        self.offsets = lengths_to_offsets(n_shingles)
        self._width = width
        self._vocabulary = words.dictionary
        self._starts = expand_ranges(padded_offsets[:-1], n_shingles)
        self._words = np.zeros(padded_offsets[-1], np.int32)
        self._words[expand_ranges(padded_offsets[:-1], n_words)] = (
            words.indices.to_numpy() + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, deterministic across tasks."""
        vocab_bytes = self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            np.uint64(0),
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64),
        )[self._words]
        hashes = word_hashes
        for word_offset in range(1, self._width):
            hashes = mix64(hashes[:-1]) + word_hashes[word_offset:]
        return mix64(hashes[self._starts]).view(np.int64)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles by their words, returning zero-based ids free of hash collisions."""
        word_ids = self._words[self._starts[:, None] + np.arange(self._width)].ravel()
        return (
            to_binary_array(word_ids, np.arange(len(self._starts) + 1) * self._width)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def sets(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given one value per shingle, return each text's distinct values in ascending order, and their offsets."""
        sorted_values = np.concatenate(
            [np.sort(segment) for segment in np.split(values, self.offsets[1:-1])]
        )
        is_run_start = np.append(changes(sorted_values), True)
        is_run_start[self.offsets] = True
        return (
            sorted_values[is_run_start[:-1]],
            lengths_to_offsets(is_run_start)[self.offsets],
        )


def bottom_k(
    sets: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``k`` values of each sorted set, and their offsets."""
    sizes = np.minimum(np.diff(offsets), k)
    return sets[expand_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)


def cluster_similar_texts(
    texts: pa.Array, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Assign each connected component of similar texts its minimum label. Texts sharing a label are not compared."""
    matcher = _TileMatcher(texts, config)
    labels = labels.copy()
    _, cluster_ids, cluster_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    is_pending = np.ones(len(labels), bool)
    for text_idx in np.argsort(cluster_sizes[cluster_ids], kind="stable"):
        is_pending[text_idx] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[text_idx]))
        for predicate in (
            matcher.overlapping,
            matcher.estimated_similar,
            matcher.similar,
        ):
            if len(candidates):
                candidates = candidates[predicate(text_idx, candidates)]
        if len(candidates):
            labels_to_merge = np.append(labels[candidates], labels[text_idx])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


class _TileMatcher:
    """Filters a text's candidate matches with three increasingly precise checks. Shingles are encoded by hash rank."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        shingles = Shingles(texts, config.shingle_words)
        shingle_ids = shingles.numbers()
        hash_by_id = np.zeros(shingle_ids.max(initial=-1) + 1, np.int64)
        hash_by_id[shingle_ids] = shingles.hashes()
        rank_by_id = np.empty(len(hash_by_id), np.int32)
        rank_by_id[np.argsort(hash_by_id)] = np.arange(len(hash_by_id))

        self._similarity = config
        self._n_distinct = len(hash_by_id)
        self._sets, self._offsets = shingles.sets(rank_by_id[shingle_ids])
        self._sizes = np.diff(self._offsets)
        self._required = config.required_overlap(self._sizes)
        sketch_values, sketch_offsets = bottom_k(
            self._sets, self._offsets, config.sketch_size
        )
        self._sketches = np.full(
            (len(texts), config.sketch_size), self._n_distinct, np.int32
        )
        self._sketches[np.arange(config.sketch_size) < self._sizes[:, None]] = (
            sketch_values
        )
        order = np.argsort(sketch_values)
        self._list_values = sketch_values[order]
        self._list_texts = offsets_to_segment_ids(sketch_offsets)[order]

    def overlapping(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check which candidates share enough sketch values with the text, using the inverted index."""
        starts, stops = (
            np.searchsorted(self._list_values, self._sketches[text_idx], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._list_texts[expand_ranges(starts, stops - starts)],
            minlength=len(self._sizes),
        )
        return overlaps[candidates] >= np.maximum(
            self._required[candidates], self._required[text_idx]
        )

    def estimated_similar(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check for enough overlap in the k smallest values of both sketches combined, a random sample of the union."""
        sketch = self._sketches[text_idx][: self._sizes[text_idx]]
        candidate_sketches = self._sketches[candidates]
        insertion_points = np.searchsorted(sketch, candidate_sketches, "right")
        is_shared = sketch[insertion_points - 1] == candidate_sketches
        in_union_sketch = (
            insertion_points + np.cumsum(~is_shared, axis=1)
            <= self._similarity.sketch_size
        )
        return (is_shared & in_union_sketch).sum(axis=1) >= np.maximum(
            self._required[candidates], self._required[text_idx]
        )

    def similar(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check which candidates reach the threshold, using the exact Jaccard similarity of the full shingle sets."""
        in_text = np.zeros(self._n_distinct, bool)
        in_text[self._set_of(text_idx)] = True
        overlaps = np.array(
            [
                np.count_nonzero(in_text.take(self._set_of(candidate)))
                for candidate in candidates
            ]
        )
        numerator, denominator = self._similarity.ratio
        return denominator * overlaps >= numerator * (
            self._sizes[text_idx] + self._sizes[candidates] - overlaps
        )

    def _set_of(self, text_idx: int) -> np.ndarray:
        return self._sets[self._offsets[text_idx] : self._offsets[text_idx + 1]]
