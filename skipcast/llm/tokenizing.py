"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skipcast.llm.arrays import split_by_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 8_000_000
# Limit each Python worker's word cache to about 60 MB.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_BYTES = 32
_PROBE_TEXT = "It's THE end,  of a\r\nline:\x0b12\t34\x0c(naïve) café. \u0301x 漢 字; Yes; New York! Why? ! ?"
# Lowercase Latin-1 letters.
_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_CLOSING_MARK = f"([{_LETTERS}])([.,;:!?])$"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer with a word-to-token-ids cache local to each Python worker.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once, which is several times faster. If it also ignores case and
    splits punctuation from words, "Word," and "word" share a cache entry. With a character mapping
    (``spelling``), words of lowercase Latin-1 letters go directly to the tokenizer's model.
    ``load`` probes for all three optimizations; none of them changes the resulting ids.
    """

    shared: Broadcast
    by_word: bool
    by_bare_word: bool
    spelling: dict[int, str] | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextEncoder:
        """Load and broadcast a tokenizer from a vocabulary file readable by the driver."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        (expected_ids,), words = _encode(tokenizer, [_PROBE_TEXT]), _PROBE_TEXT.split()
        normalized = " ".join(_normalize_words(pa.array(words)).to_pylist()).split()
        probe_results = (
            expected_ids == b"".join(_encode(tokenizer, parts))
            for parts in (words, normalized)
        )
        return cls(
            spark.sparkContext.broadcast((tokenizer, {})),
            *probe_results,
            _infer_char_mapping(tokenizer),
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids as ``ID_TYPE`` bytes, without adding special tokens.

        Null text is treated as empty.
        """
        for batch in split_by_bytes(texts.fill_null(""), _BYTES_PER_BATCH):
            if self.by_word:
                yield from _encode_by_distinct_word(batch, self._word_ids).to_pylist()
            else:
                yield from _encode(self.shared.value[0], batch.to_pylist())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self.by_bare_word:
            return self._cached_ids(words)
        normalized = _normalize_words(words)
        # Added tokens are matched before lowercasing, so leave words containing them unchanged.
        for token in self.shared.value[0].get_added_tokens_decoder().values():
            normalized = pc.if_else(
                pc.match_substring(normalized, token.content.lower()), words, normalized
            )
        return _encode_by_distinct_word(normalized, self._cached_ids)

    def _cached_ids(self, distinct_words: pa.Array) -> pa.Array:
        tokenizer, cache = self.shared.value
        words = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        model = tokenizer.model
        char_mapping = self.spelling

        def encode_and_cache(word: bytes) -> bytes:
            text = word.decode(errors="replace")
            if char_mapping and _PLAIN_WORD.fullmatch(text):
                ids = [
                    token.id for token in model.tokenize(text.translate(char_mapping))
                ]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = packed
            return packed

        return pa.array(
            [cache.get(word) or encode_and_cache(word) for word in words],
            pa.large_binary(),
        )


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each lowercase Latin-1 letter to its normalized, pre-tokenized form.

    Return None unless a word made of these letters reaches the model as a single pre-token.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(map(_PLAIN_WORD.fullmatch, added_tokens))
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        return [
            token
            for token, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text)
            )
        ]

    char_mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    return (
        char_mapping
        if pre_tokenize(_LETTERS) == [_LETTERS.translate(char_mapping)]
        else None
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.ascii_lower(words), _CLOSING_MARK, r"\1 \2")


def _encode_by_distinct_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    ids = pa.ListArray.from_arrays(
        words.offsets, encode_words(dict_array.dictionary).take(dict_array.indices)
    )
    return pc.binary_join(ids, pa.scalar(b"", pa.large_binary()))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
