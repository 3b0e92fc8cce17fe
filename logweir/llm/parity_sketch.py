"""Parity sketches of shingle sets, computed on the executors during the Jaccard join.

A sketch is a bit vector in which each shingle toggles the bit selected by its hash. Shingles common to two sets cancel
out, so the Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference. The
sketch is used in two forms:

- Segmented: the full 2**64 bits are partitioned into segments, whose number depends on the set's size band. A
  segment's key is the XOR of its hashed set-bit positions. If two sets differ by at most ``k`` shingles, at least one
  of any ``k + 1`` segments matches.
- Folded: reduced to a few bits per shingle, it prunes most dissimilar pairs by comparing a few machine words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.words import Ragged, mix64, split_words, hash_ngrams

# A set belongs to the lowest band b for which its size is at most SMALLEST_BAND * BAND_RATIO**b.
SMALLEST_BAND = 64
BAND_RATIO = 4
# The low bits of a key encode its band.
BAND_MASK = 15

FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Match threshold: a Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "a similarity needs a percentage from 1 to 100 and shingles of at least one word"
            )

    def allowed_difference(
        self, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


class SimilarityConfig(NamedTuple):
    """Segment keys for one size band. ``keys`` has one row for each set index in ``members``.

    A set can drop any ``spare`` of its keys and still share a key with every set that it matches.
    """

    band: int
    members: np.ndarray
    keys: Ragged
    spare: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes, is_shingle = hash_ngrams(words.hashes(), shingle_words)
    is_shingle[words.bounds[:-1][words.sizes > 0]] = True
    shingles = Ragged(hashes, words.bounds).where(is_shingle)
    for doc_shingles in shingles:
        doc_shingles.sort()
    return shingles.where(shingles.changes())


def build_segments(sets: Ragged, similarity: Similarity) -> Iterator[SimilarityConfig]:
    """Yield segment keys per band, including each set in its own band and any lower band that could hold a match.

    A pair is compared in the band of the smaller set.
    """
    sizes, percent = sets.sizes, similarity.percent
    band = 0
    lower_bound = 0
    upper_bound = SMALLEST_BAND
    while lower_bound < sizes.max(initial=0):
        num_segments = upper_bound * 100 // percent
        in_band = (sizes > lower_bound) & (sizes <= num_segments)
        member_sizes = sizes[in_band]
        if len(member_sizes):
            max_match_size = np.where(
                member_sizes <= upper_bound, member_sizes * 100 // percent, upper_bound
            )
            min_keys = similarity.allowed_difference(member_sizes, max_match_size) + 1
            hashes = Ragged(
                sets.values[np.repeat(in_band, sizes)],
                np.append(0, np.cumsum(member_sizes)),
            )
            keys = _compute_segment_keys(hashes, num_segments, min_keys)
            band_keys = (keys.values & ~np.uint64(BAND_MASK) | np.uint64(band)).view(
                np.int64
            )
            yield SimilarityConfig(
                band,
                np.flatnonzero(in_band),
                Ragged(band_keys, keys.bounds),
                keys.sizes - min_keys,
            )
        band = band + 1
        lower_bound = upper_bound
        upper_bound = upper_bound * BAND_RATIO


def _compute_segment_keys(
    hashes: Ragged, num_segments: int, min_keys: np.ndarray
) -> Ragged:
    """Return the keys of each set's non-empty segments.

    Empty segments are common to most sets, so their keys are only used as padding to reach ``min_keys``.
    """
    segment_ids = Ragged(
        (hashes.values >> 32) * np.uint64(num_segments) >> 32, hashes.bounds
    )
    starts = np.flatnonzero(segment_ids.changes())
    keys = Ragged(
        np.bitwise_xor.reduceat(mix64(hashes.values), starts),
        np.searchsorted(starts, hashes.bounds),
    )
    pad_counts = np.maximum(min_keys - keys.sizes, 0)
    if not pad_counts.any():
        return keys
    empty_segments = [
        np.setdiff1d(np.arange(num_segments, dtype=np.uint64), ids)[:n]
        for ids, n in zip(segment_ids, pad_counts)
        if n
    ]
    padded = np.insert(
        keys.values,
        np.repeat(keys.bounds[1:], pad_counts),
        mix64(np.concatenate(empty_segments)),
    )
    return Ragged(padded, keys.bounds + np.append(0, np.cumsum(pad_counts)))


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return each set's folded sketch as a row of 64-bit words, sized for the largest set."""
    n_bits = 64 * (max(map(len, sets)) * FOLDED_BITS_PER_SHINGLE // 64 + 1)
    parities = (
        np.bincount((hashes % np.uint64(n_bits)).view(np.int64), minlength=n_bits) & 1
        == 1
        for hashes in sets
    )
    return np.stack([np.packbits(parity) for parity in parities]).view(np.uint64)


def find_verified_links(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    similarity: Similarity,
    merge_groups: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield (probe index, target index, Jaccard similarity) for matching pairs in different ``groups``.

    If ``merge_groups`` is set, each match merges its two groups, so there are fewer pairs returned than sets.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    sketches = build_folded_sketches(sets)
    groups = groups.copy()
    for probe in probes:
        candidates = targets[groups[targets] != groups[probe]]
        max_difference = similarity.allowed_difference(sizes[probe], sizes[candidates])
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            np.maximum(hamming, np.abs(sizes[candidates] - sizes[probe]))
            <= max_difference
        ]:
            if groups[candidate] == groups[probe]:
                continue
            intersection_size = len(
                np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
            )
            union_size = sizes[probe] + sizes[candidate] - intersection_size
            if 100 * intersection_size >= similarity.percent * union_size:
                yield probe, candidate, intersection_size / union_size
                if merge_groups:
                    groups[groups == groups[candidate]] = groups[probe]
