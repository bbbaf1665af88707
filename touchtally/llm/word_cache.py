"""Tokenisation with a word-level cache, so the ``tokenizers`` library encodes each distinct word only once."""

import string
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchtally.llm.batches import (
    as_strings,
    lengths_to_offsets,
    flatten_bytes,
    unflatten_bytes,
)

CACHE_BYTES = 128 << 20
BYTES_PER_ENTRY = 120
WORDS_PER_CALL = 64


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_DELIMITERS = _build_byte_mask(b" \n.,")
_LETTERS = _build_byte_mask(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = _build_byte_mask(b"\x80\x81\x9a\xc2")


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets at which the byte-level regex always splits and across which it never looks.

    These are a space or line feed after non-whitespace, and a full stop or comma after a letter.
    """
    offsets = np.flatnonzero(_DELIMITERS.take(data[1:])) + 1
    prev_bytes = data[offsets - 1]
    after_non_whitespace = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_WIDE_SPACE_BYTES.take(data[offsets - 2])
    )
    return offsets[
        np.where(
            data[offsets] <= ord(" "), after_non_whitespace, _LETTERS.take(prev_bytes)
        )
    ]


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    crosses_boundary = [
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n.,")
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    covers_all_bytes = tokenizer.get_vocab().keys() >= set(ByteLevel.alphabet())
    return (
        is_plain_byte_level
        and covers_all_bytes
        and tokenizer.normalizer is None
        and not any(crosses_boundary)
    )


class CachedTokenizer:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Compatible byte-level tokenizers encode word by word, with results cached up to a fixed memory limit. All
    other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_caching(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        # A byte-level vocabulary represents each byte as one character.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [encode([text])[0].ids for text in as_strings(texts)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _learn(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Cache and return new words' packed ids, concatenating words where safe and splitting ids by byte length."""
        data, offsets = flatten_bytes(pa.array(as_strings(words)))
        is_boundary = ~np.isin(offsets, _find_word_starts(data)) | (
            np.arange(len(offsets)) % WORDS_PER_CALL == 0
        )
        ids, _ = self._ask(unflatten_bytes(data, offsets[is_boundary]))
        packed = unflatten_bytes(
            ids.view(np.uint8),
            4 * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )
        self._known.update(
            zip(words.to_numpy(False), packed.to_numpy(False), strict=True)
        )
        self._known_bytes += len(data) + ids.nbytes + BYTES_PER_ENTRY * len(words)
        return packed

    def _make_room(self) -> None:
        """If the cache is over its limit, evict the most recently added words, which tend to be the rarest."""
        if self._known_bytes > CACHE_BYTES:
            while self._known_bytes > CACHE_BYTES * 3 // 4:
                word, ids = self._known.popitem()
                self._known_bytes -= len(word) + len(ids) + BYTES_PER_ENTRY

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text in it. Nulls are treated as empty."""
        if not self._by_word:
            return self._ask(texts)
        self._make_room()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_starts(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        packed = pa.array(
            list(map(self._known.get, words.dictionary.to_numpy(False))),
            pa.large_binary(),
        )
        if packed.null_count:
            is_cache_miss = packed.is_null()
            packed = pc.replace_with_mask(
                packed,
                is_cache_miss,
                self._learn(words.dictionary.filter(is_cache_miss)),
            )
        ids, id_offsets = flatten_bytes(packed.take(words.indices))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )
