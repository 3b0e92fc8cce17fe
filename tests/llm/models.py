"""Simple, unoptimized reference implementations of the corpus operators."""

import itertools
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

from tokenizers import Tokenizer


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> frozenset[tuple]:
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int = 75
) -> set[tuple[int, int]]:
    """Return the document pairs that meet the Jaccard threshold, comparing every pair that shares a shingle."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in candidate_pairs
    )
    return {
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def components(
    docs: Iterable[tuple], threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = {doc_id: shingles_of(text, width) for doc_id, text in docs}
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for pair in similar_pairs(shingle_sets, threshold_pct):
        min_root, max_root = sorted(map(find_root, pair))
        parents[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]


@cache
def tokenizer() -> Tokenizer:
    bpe_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


def token_receipts(docs: Iterable[tuple]) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: doc[0])
    encodings = tokenizer().encode_batch_fast(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    summaries, offset = [], 0
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids = [*encoding.ids, 2]
        summaries.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    return summaries


def base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    fails_quality_check = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        fails_quality_check,
    )


def family_phrases(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    ngrams = (
        (i, " ".join(words[i : i + n]))
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    )
    matches = [
        (i, phrase_labels[ngram]) for i, ngram in ngrams if ngram in phrase_labels
    ]
    starts = [i for i, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def shaped_secrets(text: str | None) -> list[tuple]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(matches, key=lambda secret: secret[1])


def greedy_shards(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each group's shard ID, filling shards greedily up to ``capacity`` with at least one group per shard."""
    shard_ids, shard_size = [], 0
    for size in sizes:
        starts_new_shard = bool(shard_ids) and shard_size + size > capacity
        shard_ids.append((shard_ids[-1] if shard_ids else 0) + starts_new_shard)
        shard_size = size if starts_new_shard else shard_size + size
    return shard_ids


def smallest_largest_shard(sizes: Sequence[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions, using dynamic programming."""
    prefix_sums = [0, *itertools.accumulate(sizes)]
    min_max_sizes = prefix_sums
    for _ in range(num_shards - 1):
        min_max_sizes = [
            min(
                max(min_max_sizes[split], total - prefix_sums[split])
                for split in range(i + 1)
            )
            for i, total in enumerate(prefix_sums)
        ]
    return min_max_sizes[-1]
