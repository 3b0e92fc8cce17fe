"""Broadcast public tokenizer files to executors and encode each distinct word once rather than per occurrence."""

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from logweir.llm.words import Ragged, Words, sizes_to_offsets, pretokenize, utf8_bytes

# These limit each worker's encoding cache to about 60 MB per vocabulary. They do not affect results.
REMEMBERED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 40

# Pre-tokenization regex for GPT-2-style byte-level BPE. Rank files do not include it.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 512


@dataclass
class _Encoder:
    """A loaded tokenizer. ``is_separable`` means that no token crosses a `pretokenize` boundary."""

    encode: Callable[[list[str]], Iterable[list[int]]]
    is_raw_byte: np.ndarray
    word_prefix: str
    is_separable: bool
    remembered: dict[str, bytes] = field(default_factory=dict)


def _load_json(content: bytes) -> _Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
        and None
        not in map(
            tokenizer.token_to_id, tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
    )
    token_ids = range(tokenizer.get_vocab_size())
    token_lengths = np.array(
        [len(tokenizer.id_to_token(token_id) or "") for token_id in token_ids]
    )
    is_raw_byte = [
        "\N{REPLACEMENT CHARACTER}" in tokenizer.decode([token_id])
        for token_id in token_ids
    ]

    def encode_batch(texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def encode_pretokenized(texts: list[str]) -> Iterable[list[int]]:
        """Encode all texts as one pre-tokenized sequence, which is twice as fast for short texts.

        Every byte belongs to exactly one token, so byte offsets map the tokens back to their texts.
        """
        ids = tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        bounds = np.searchsorted(
            sizes_to_offsets(token_lengths[ids]), utf8_bytes(pa.array(texts)).bounds
        )
        return (ids[start:stop] for start, stop in pairwise(bounds.tolist()))

    return _Encoder(
        encode_pretokenized if is_plain_byte_level else encode_batch,
        np.array(is_raw_byte),
        " ",
        is_plain_byte_level,
    )


def _load_tiktoken(content: bytes) -> _Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_raw_byte = np.zeros(encoding.n_vocab, bool)
    is_raw_byte[list(ranks.values())] = [
        "\N{REPLACEMENT CHARACTER}" in t.decode(errors="replace") for t in ranks
    ]
    return _Encoder(
        lambda texts: map(encoding.encode_ordinary, texts),
        is_raw_byte,
        " ",
        is_separable=True,
    )


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_raw_byte = np.array(model.is_byte(list(range(len(model)))))
    return _Encoder(
        lambda texts: model.encode(texts, num_threads=1),
        is_raw_byte,
        "",
        is_separable=False,
    )


_LOADERS = {
    ".json": _load_json,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}


class Vocabulary:
    """A broadcast ``.json`` (tokenizers), ``.tiktoken`` or ``.model`` (sentencepiece) file for use in Spark tasks.

    The file is read on the driver from ``folder``, which defaults to ``$TOKENIZER_DIR``. Special token strings in the
    input are encoded as ordinary text, so a document cannot inject special tokens.
    """

    def __init__(self, spark: SparkSession, file_name: str, folder: str | None = None):
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"a vocabulary file ends in one of {', '.join(_LOADERS)}, unlike {file_name}"
            )
        self._load = _LOADERS[path.suffix]
        self._shared = spark.sparkContext.broadcast({"content": path.read_bytes()})

    @property
    def _encoder(self) -> _Encoder:
        # Workers keep broadcast values between tasks, so the tokenizer and its cache stored there are reused.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._load(state["content"])
        return state["encoder"]

    @property
    def is_raw_byte(self) -> np.ndarray:
        """Mask of byte-fallback token ids, which are used when no token covers a whole character."""
        return self._encoder.is_raw_byte

    def __len__(self) -> int:
        return len(self.is_raw_byte)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each full text, exactly matching the underlying tokenizer's output."""
        if not self._encoder.is_separable:
            return self._encode_each(texts.to_pylist())
        pretokens = pretokenize(texts)
        return _expand_words_to_ids(
            pretokens,
            self._encode_each(
                pretokens.vocabulary.to_numpy(zero_copy_only=False).tolist()
            ),
        )

    def encode_words(self, words: Words) -> Ragged:
        """Return the token ids of each text's words, encoding every word as if it had a single leading space."""
        prefixed_words = self._encoder.word_prefix + words.vocabulary.to_numpy(
            zero_copy_only=False
        )
        return _expand_words_to_ids(words, self._encode_each(prefixed_words.tolist()))

    def _encode_each(self, texts: list[str]) -> Ragged:
        encoder = self._encoder
        if len(encoder.remembered) > REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(encoder.remembered) - REMEMBERED_WORDS * 3 // 4):
                encoder.remembered.popitem()
        packed_ids = list(map(encoder.remembered.get, texts))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices,
                encoder.encode([texts[index] for index in indices]),
                strict=True,
            ):
                packed_ids[index] = array("I", ids).tobytes()
                if len(texts[index]) <= MAX_CACHED_WORD_LENGTH:
                    encoder.remembered[texts[index]] = packed_ids[index]
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return Ragged(
            np.frombuffer(b"".join(packed_ids), np.uint32), sizes_to_offsets(sizes)
        )


def _expand_words_to_ids(words: Words, ids_by_word: Ragged) -> Ragged:
    """Replace each word with its token ids."""
    sizes = ids_by_word.sizes[words.values]
    offsets = sizes_to_offsets(sizes)
    gather_indices = np.repeat(
        ids_by_word.bounds[words.values] - offsets[:-1], sizes
    ) + np.arange(offsets[-1])
    return Ragged(ids_by_word.values[gather_indices], offsets[words.bounds])
