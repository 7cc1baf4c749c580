"""Encode batches of texts as token ids using a ``tokenizers`` file."""

import os
import string
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import flatten_string_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2**20
_WORD_BATCH_SIZE = 512
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Sample text for detecting whether a tokenizer drops whitespace, folds case and splits letters from punctuation.
_PROBE_TEXT = f" It's  one\ttext,\n\nof 2 lines. {_LATIN_LETTERS} " + " ".join(
    f"Word{mark}" for mark in string.punctuation
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file as a JSON string from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file, since jobs broadcast its contents.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class _TokenCache:
    """A cache of packed token ids keyed by string. It is cleared when full."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        self._strings = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def look_up(self, strings: pa.Array) -> pa.Array:
        if len(self._strings) > _REMEMBERED_WORDS:
            self._strings, self._ids = self._strings[:0], self._ids[:0]
        n_cached = len(self._strings)
        # Dictionary encoding orders values by first appearance, so cached strings keep their indices.
        encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        self._strings = encoded.dictionary
        batch_starts = range(n_cached, len(self._strings), _WORD_BATCH_SIZE)
        new_ids = [
            self._packed_ids(self._strings.slice(start, _WORD_BATCH_SIZE))
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(encoded.indices[n_cached:])

    def _packed_ids(self, strings: pa.Array) -> pa.Array:
        ids = list(self._encode(strings.to_numpy(zero_copy_only=False).tolist()))
        offsets = (
            np.cumsum([0, *map(len, ids)], dtype=np.int64) * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


class Encoder:
    """Encodes full texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer encodes words independently, a text's ids are the concatenation of its words' ids, and a word of
    Latin letters encodes as its lowercased letters followed by its trailing punctuation. Each distinct part is then
    encoded once and cached, which is about ten times faster than encoding every occurrence. A probe text determines
    whether this fast path applies; other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems, self._rests = _TokenCache(self._encode_stems), _TokenCache(
            self._encode_texts
        )
        self._spelling = str.maketrans(
            {letter: self._spell(letter) for letter in _LATIN_LETTERS}
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = [
            self._encode_by_word(pa.array([probe]))[0].tolist()
        ] == self._encode_texts([probe])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be non-null."""
        if self._by_word:
            return self._encode_by_word(texts)
        return [
            np.array(self._encode_texts([text.as_py()])[0], TOKEN_ID_DTYPE)
            for text in texts
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        encoded = word_lists.values.dictionary_encode()
        words = encoded.dictionary
        is_latin_word = pc.match_substring_regex(
            words, f"^[{_LATIN_LETTERS}]+[[:punct:]]*$"
        )
        stem_ids = self._stems.look_up(
            pc.if_else(
                is_latin_word,
                pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)),
                "",
            )
        )
        remainder_ids = self._rests.look_up(
            pc.if_else(is_latin_word, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        )
        word_ids = pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )
        data, byte_offsets = flatten_string_bytes(word_ids.take(encoded.indices))
        return np.split(
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[word_lists.offsets.to_numpy()[1:-1]]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _spell(self, letter: str) -> str:
        """Return the pre-tokenized form of a letter, as passed to the tokenizer's model."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _encode_stems(self, stems: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        pre_tokenized = (
            stem if stem.isascii() else stem.translate(self._spelling) for stem in stems
        )
        return [[token.id for token in tokenize(stem)] for stem in pre_tokenized]

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
