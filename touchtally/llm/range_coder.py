"""Compress token ids into self-contained blocks with an adaptive context-mixing range coder.

A block is split into lanes of consecutive ids. Each lane has its own arithmetic coder, while all lanes share one
model and advance in lockstep, so one vectorised NumPy operation codes a symbol in every lane. The model is reset
for each block and uses only integer arithmetic.

Layout, little-endian: the CRC-32 of the rest of the block; the magic bytes; the number of ids; their CRC-32; the
alphabet's size in bytes; the alphabet (zlib-compressed deltas of the distinct ids, 32 bits each); each lane's word
count (16 bits); the lanes' code words (32 bits).
"""

import struct
import zlib
from math import ceil

import numpy as np

from touchtally.llm.batches import lengths_to_offsets

MAGIC = b"TCM1"
LANE_LENGTH = 512

_HEADER = struct.Struct("<4sIII")
_WORD = np.uint64(1 << 32)
_HISTORY_BITS = 4
_HISTORY_MASK = (1 << _HISTORY_BITS) - 1
_PAIR_SLOTS = 1 << 17
_PAIR_MULTIPLIER = 40_503
_MAX_WEIGHT = 1 << 26
_REFRESH_STEPS = frozenset([1, 2, 4, 8, 16, 32, 64, 128, 192, 256, 384])


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def _mask_if_negative(values: np.ndarray) -> np.ndarray:
    return values >> 31


class _ContextMixingModel:
    """A linear mixture of three predictions of each lane's next symbol.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict one symbol, looked up by the
    previous symbol and the previous pair. A prediction boosts its symbol's weight. The boost is learned separately
    for each state: the two contexts' recent hit/miss history, and whether their predictions agree.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._counts = np.ones(alphabet_size, np.int64)
        self._outcomes = np.tile([4, 1, 1, 0], (2 << 2 * _HISTORY_BITS, 1))
        self._slots = np.zeros(alphabet_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._last, self._pending, self._step = 0, [], 0
        self._refresh()

    def _refresh(self) -> None:
        scale = max(1 << 16, 8 * len(self._counts))
        self.sizes = (1 + self._counts * scale // self._counts.sum()).astype(np.int32)
        self.starts = lengths_to_offsets(self.sizes).astype(np.int32)
        misses, order1_hits, order2_hits, joint_hits = self._outcomes.T
        weights = (
            np.array([2 * order1_hits + joint_hits, 2 * order2_hits + joint_hits])
            * int(self.starts[-1])
            // (2 * misses)
        )
        self._weights = np.minimum(weights, _MAX_WEIGHT).astype(np.int32)
        self._symbol_at = None

    def predict(self) -> np.ndarray:
        """Look up the context predictions and return each lane's total weight."""
        slots = self._slots.take(self._contexts)
        self._guesses, self._history = slots >> _HISTORY_BITS, slots & _HISTORY_MASK
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._history[0] << _HISTORY_BITS | self._history[1]
        ) << 1 | predictions_agree
        self._boosts = self._weights.take(self._state, axis=1)
        return (self.starts[-1] + self._boosts[0] + self._boosts[1]).astype(np.uint64)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given points."""
        if self._symbol_at is None:
            symbols = np.arange(
                len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))
            )
            self._symbol_at = np.repeat(symbols, self.sizes)
        swap_mask = _mask_if_negative(self._guesses[1] - self._guesses[0])
        offsets = points - self.starts.take(self._guesses)
        offsets[0] -= self._boosts[1] & swap_mask
        offsets[1] -= self._boosts[0] & ~swap_mask
        offsets = np.minimum(np.maximum(offsets, 0), self._boosts)
        return self._symbol_at.take(points - offsets[0] - offsets[1])

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model."""
        index = symbols.astype(np.intp)
        errors = self._guesses - symbols
        hits = (errors == 0).astype(np.int32)
        start_boosts = self._boosts & _mask_if_negative(errors)
        size_boosts = self._boosts * hits
        start = self.starts.take(index) + start_boosts[0] + start_boosts[1]
        size = self.sizes.take(index) + size_boosts[0] + size_boosts[1]
        # Replace a prediction once it has no recent hits. When lanes share a context, the last write wins.
        history = (self._history << 1 | hits) & _HISTORY_MASK
        predictions = symbols + (errors & _mask_if_negative(-history))
        self._slots[self._contexts.ravel()] = (
            predictions << _HISTORY_BITS | history
        ).ravel()
        self._contexts[0] = index
        self._contexts[1] = len(self._counts) + (
            (self._last * _PAIR_MULTIPLIER + symbols) & (_PAIR_SLOTS - 1)
        )
        self._last = symbols
        self._pending.append((symbols, (self._state << 1 | hits[1]) << 1 | hits[0]))
        self._step += 1
        if self._step in _REFRESH_STEPS:
            observed_symbols, outcomes = map(
                np.concatenate, zip(*self._pending, strict=True)
            )
            self._counts += np.bincount(observed_symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._pending.clear()
            self._refresh()
        return start.astype(np.uint64), size.astype(np.uint64)


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = ceil(count / LANE_LENGTH)
    return num_lanes, ceil(count / num_lanes)


def _encode_lanes(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row of symbols as a lane, returning the per-lane word counts and the concatenated code words."""
    num_lanes, lane_length = symbols.shape
    model = _ContextMixingModel(alphabet_size, num_lanes)
    low, width, carry = (
        np.zeros(num_lanes, np.uint64),
        ~np.zeros(num_lanes, np.uint64),
        np.zeros(num_lanes, bool),
    )
    words = np.zeros((lane_length + 2, num_lanes), np.uint64)
    word_counts = np.zeros(num_lanes, np.intp)

    def emit_words(lanes: np.ndarray) -> None:
        words[word_counts[lanes], lanes] = (low[lanes] >> 32) + carry[lanes] * _WORD
        word_counts[lanes] += 1
        carry[lanes] = False
        low[lanes] <<= 32
        width[lanes] <<= 32

    for column in np.ascontiguousarray(symbols.T):
        width //= model.predict()
        start, size = model.advance(column)
        start *= width
        low += start
        carry |= low < start
        width *= size
        emit_words(np.flatnonzero(width < _WORD))
    emit_words(np.arange(num_lanes))
    emit_words(np.arange(num_lanes))
    stream = words.T[np.arange(lane_length + 2) < word_counts[:, None]]
    while (carry_bits := stream >> 32).any():
        stream &= _WORD - 1
        stream[:-1] += carry_bits[1:]
    return word_counts, stream


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, lane_length: int, alphabet_size: int
) -> np.ndarray:
    model = _ContextMixingModel(alphabet_size, len(word_counts))
    words = words.astype(np.uint64)
    cursor = lengths_to_offsets(word_counts)[:-1] + 2
    code = words[cursor - 2] << 32 | words[cursor - 1]
    width = ~np.zeros(len(word_counts), np.uint64)
    symbols = np.empty((lane_length, len(word_counts)), np.int32)
    for column in symbols:
        width //= model.predict()
        column[:] = model.locate((code // width).astype(np.int32))
        start, size = model.advance(column)
        code -= start * width
        width *= size
        lanes = np.flatnonzero(width < _WORD)
        code[lanes] = code[lanes] << 32 | words[cursor[lanes]]
        width[lanes] <<= 32
        cursor[lanes] += 1
    return symbols.T


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids into a block."""
    ids = np.ascontiguousarray(ids, "<u4")
    is_present = np.bincount(ids) > 0
    num_lanes, lane_length = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * lane_length, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    word_counts, words = _encode_lanes(
        symbols.reshape(num_lanes, lane_length), int(is_present.sum())
    )
    alphabet = zlib.compress(
        np.diff(np.flatnonzero(is_present), prepend=0).astype("<u4")
    )
    header = _HEADER.pack(MAGIC, len(ids), zlib.crc32(ids), len(alphabet))
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying the checksums of both the stored bytes and the decoded ids."""
    body = block[4:]
    if not body.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("the block's bytes fail their checksum")
    _, count, ids_crc, alphabet_bytes = _HEADER.unpack_from(body)
    num_lanes, lane_length = _lane_shape(count)
    lanes_offset = _HEADER.size + alphabet_bytes
    alphabet = (
        np.frombuffer(zlib.decompress(body[_HEADER.size : lanes_offset]), "<u4")
        .cumsum()
        .astype("<u4")
    )
    word_counts = np.frombuffer(body, "<u2", num_lanes, lanes_offset)
    words = np.frombuffer(body, "<u4", -1, lanes_offset + 2 * num_lanes)
    ids = alphabet.take(
        _decode_lanes(word_counts, words, lane_length, len(alphabet)).ravel()[:count]
    )
    if zlib.crc32(ids) != ids_crc:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return ids
