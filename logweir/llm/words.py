"""Split a batch of texts into words inside a task, using flat arrays instead of one Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 * 1024 * 1024

_BYTES = np.arange(256)
# Lookup tables marking the bytes that can be part of a word.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Bytes that cannot start a Unicode whitespace character in UTF-8.
_UNAMBIGUOUS_NON_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, stored contiguously. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def total(self, counts: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``counts``, which has one integer or boolean per value."""
        return np.diff(sizes_to_offsets(counts)[self.bounds])

    def where(self, keep: np.ndarray) -> "Ragged":
        return Ragged(self.values[keep], sizes_to_offsets(keep)[self.bounds])

    def tallies(self) -> "Ragged":
        """Count the occurrences of each distinct value per row. Values must be less than 2**32."""
        sorted_keys = np.sort(self.owners << 32 | self.values)
        run_starts = np.flatnonzero(changes(sorted_keys))
        return Ragged(
            np.diff(run_starts, append=len(sorted_keys)),
            np.searchsorted(run_starts, self.bounds),
        )

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = changes(self.values)
        mask[self.bounds[:-1][self.sizes > 0]] = True
        return mask


@dataclass(frozen=True)
class Words(Ragged):
    """The words of each text, dictionary-encoded as indices into a per-batch ``vocabulary``."""

    vocabulary: pa.Array

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.values]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return Ragged(hashes[self.values], self.bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Distribute 64-bit values uniformly using the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def iter_bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch, each about `SLICE_BYTES` in size. A text is never split, even if it is larger.

    Releases unused Arrow pool memory after the last slice, since a long-lived worker would otherwise retain it.
    """
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(changes(byte_offsets // SLICE_BYTES)).tolist()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of ``word_bytes``."""
    text_bytes = utf8_bytes(texts)
    in_word = np.frombuffer(
        text_bytes.values.tobytes().translate(word_bytes.tobytes()), bool
    )
    is_start = in_word & Ragged(in_word, text_bytes.bounds).changes()
    bounds = np.searchsorted(np.flatnonzero(is_start), text_bytes.bounds)
    return _dictionary_encode_words(
        text_bytes.values[in_word], np.flatnonzero(is_start[in_word]), bounds
    )


def pretokenize(texts: pa.Array) -> Words:
    """Losslessly split each text where byte-level BPE never merges, so the pieces can be encoded independently.

    Splits occur before a word's leading space, and between an ASCII letter and a following ASCII non-letter.
    """
    text_bytes = utf8_bytes(texts)
    data = text_bytes.values
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_indices] = _UNAMBIGUOUS_NON_SPACE[data[space_indices + 1]]
    non_empty = text_bytes.sizes > 0
    is_start[text_bytes.bounds[1:][non_empty] - 1] = False
    is_start[text_bytes.bounds[:-1][non_empty]] = True
    starts = np.flatnonzero(is_start)
    return _dictionary_encode_words(
        text_bytes.values, starts, np.searchsorted(starts, text_bytes.bounds)
    )


def _dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> Words:
    offsets = pa.py_buffer(np.append(starts, len(data)))
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(data)
    ).dictionary_encode()
    return Words(encoded.indices.to_numpy(), bounds, encoded.dictionary)


def hash_ngrams(hashes: Ragged, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams that are complete.

    N-grams are truncated at the end of their text.
    """
    remaining = np.repeat(hashes.bounds[1:], hashes.sizes) - np.arange(
        len(hashes.values)
    )
    ngram_hashes = hashes.values.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        np.add(
            ngram_hashes[:-shift],
            hashes.values[shift:],
            out=ngram_hashes[:-shift],
            where=remaining[:-shift] > shift,
        )
    return mix64(ngram_hashes), remaining >= ngram_size


def count_repeated_ngram_words(words: Words, ngram_size: int = 5) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    ngram_hashes, is_complete = hash_ngrams(
        Ragged(mix64(words.owners << 32 | words.values), words.bounds), ngram_size
    )
    starts = np.flatnonzero(is_complete)
    sorted_hashes = np.sort(ngram_hashes[starts])
    is_repeated = pc.is_in(
        pa.array(ngram_hashes[starts]), pa.array(sorted_hashes[~changes(sorted_hashes)])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    is_covered = np.zeros(len(ngram_hashes), bool)
    for shift in range(ngram_size):
        is_covered[starts + shift] = True
    return words.total(is_covered)


def count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for index, text_bytes in enumerate(utf8_bytes(texts)):
        lines = list(filter(bytes.strip, text_bytes.tobytes().split(b"\n")))
        counts[:, index] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
