"""Batched SentencePiece BPE encoding with seeded BPE-dropout.

Adjacent symbols that form a piece enter a priority queue, best score first and leftmost on a tie. A dequeued
merge is dropped permanently if a hash of the text's seed, its position and its piece falls below the dropout
rate (Provilkov et al., 2020). The segmentation is therefore independent of the order in which words are processed.
"""

import heapq
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchtally.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    code_points,
    flatten_bytes,
    hash_uint64,
    unflatten_bytes,
)

SPACE_MARK = "▁"

# Upper bounds of the word length buckets for vectorised merging. Longer words are merged one at a time.
WORD_LENGTHS = (1, 3, 5, 7, 9, 12, 16, 24, 40, 64)
WORDS_PER_CHUNK = 16_384
SYMBOLS_IN_STEP = 1 << 21

# A queue entry bit-packs (score rank, position in word, piece id), so the smallest entry is the next merge.
_PIECE_BITS, _PLACE_BITS = 20, 8
_PIECE = (1 << _PIECE_BITS) - 1
_PLACE = (1 << _PLACE_BITS) - 1
_NO_MERGE = 1 << 61
_WORD_BREAK = 1 << 62
_ABSORBED, _UNKNOWN = -1, -2

_PROBE_TEXT = " Unchanged  ﬁrst\tsample, 123 internationalisations \U0001f9ea "


class MergeModel:
    """Encoder and decoder for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(n): n
            for n in piece_ids
            if not any(check(n) for check in special_checks)
        }
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )

        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in vocab.items()
        }
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in piece_ids], pa.large_binary()
        )

        self._char_ids = np.full(0x110000, _UNKNOWN, np.int32)
        for piece in (piece for piece in vocab if len(piece) == 1):
            # A literal space mark in the input stays unknown and uses byte fallback, so it is not decoded as a space.
            self._char_ids[ord(piece.replace(SPACE_MARK, " "))] = vocab[piece]

        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in piece_ids],
            return_inverse=True,
        )[1].tolist()
        merges = {pair: _NO_MERGE for piece in vocab for pair in pairwise(piece)}
        for piece, piece_id in vocab.items():
            entry = ranks[piece_id] << _PLACE_BITS + _PIECE_BITS | piece_id
            merges |= {
                (piece[:split], piece[split:]): entry for split in range(1, len(piece))
            }
        self._merges = {
            vocab[left] << _PIECE_BITS | vocab[right]: entry
            for (left, right), entry in merges.items()
            if left in vocab and right in vocab
        }
        self._pairs = pd.Index(np.fromiter(self._merges, np.int64))
        self._entries = np.array([*self._merges.values(), _WORD_BREAK])

        if self.encode([_PROBE_TEXT], np.zeros(1, np.int64), 0.0)[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "lossless encoding needs a BPE model with byte fallback and without normalisation"
            )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._entries[
            self._pairs.get_indexer(left.astype(np.int64) << _PIECE_BITS | right)
        ]

    def _merge_short(
        self,
        symbols: np.ndarray,
        entries: np.ndarray,
        should_drop: Callable,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Apply merges in place to a batch of short words, vectorised with one matrix column per word."""
        num_words = len(starts)
        char_offsets = np.arange(lengths.max())[:, None]
        in_word = char_offsets < lengths
        positions = np.minimum(starts + char_offsets, len(symbols) - 1)
        queues = np.where(
            char_offsets < lengths - 1,
            entries[positions] | char_offsets << _PIECE_BITS,
            _NO_MERGE,
        )
        flat_queues = queues.ravel()
        tokens = symbols[positions].ravel()
        # Length in characters of the symbol in each cell, and of the preceding symbol.
        spans = np.ones(len(flat_queues), np.int8)
        prev_spans = np.ones(len(flat_queues), np.int8)
        while len(
            word := np.flatnonzero((next_merge := queues.min(axis=0)) < _NO_MERGE)
        ):
            next_merge = next_merge[word]
            offset = next_merge >> _PIECE_BITS & _PLACE
            piece = next_merge & _PIECE
            cell = offset * num_words + word
            flat_queues[cell] = _NO_MERGE
            accepted = np.flatnonzero(~should_drop(starts[word] + offset, piece))
            word = word[accepted]
            offset = offset[accepted]
            piece = piece[accepted]
            cell = cell[accepted]
            span = spans[cell].astype(np.int64)
            right = cell + span * num_words
            span += spans[right]
            tokens[cell], tokens[right], flat_queues[right], spans[cell] = (
                piece,
                _ABSORBED,
                _NO_MERGE,
                span,
            )

            idx = np.flatnonzero(offset + span < lengths[word])
            next_cell = cell[idx] + span[idx] * num_words
            prev_spans[next_cell] = span[idx]
            flat_queues[cell[idx]] = (
                self._look_up(piece[idx], tokens[next_cell])
                | offset[idx] << _PIECE_BITS
            )

            idx = np.flatnonzero(offset)
            step = prev_spans[cell[idx]].astype(np.int64)
            prev_cell = cell[idx] - step * num_words
            flat_queues[prev_cell] = (
                self._look_up(tokens[prev_cell], piece[idx])
                | (offset[idx] - step) << _PIECE_BITS
            )
        symbols[positions[in_word]] = tokens[in_word.ravel()]

    def _merge_long(
        self, symbols: np.ndarray, should_drop: Callable, start: int, length: int
    ) -> None:
        """Apply merges in place to a single long word, using a heap as the priority queue."""
        tokens = symbols[start : start + length].tolist()
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < length:
                entry = self._merges.get(
                    tokens[left] << _PIECE_BITS | tokens[right], _NO_MERGE
                )
                if entry < _NO_MERGE:
                    heapq.heappush(
                        heap,
                        (
                            entry >> _PIECE_BITS,
                            left,
                            right,
                            next_pos[right],
                            entry & _PIECE,
                        ),
                    )

        for offset in range(length - 1):
            push_candidate(offset, offset + 1)
        while heap:
            _, left, right, end, piece = heapq.heappop(heap)
            is_current = (
                next_pos[left] == right
                and next_pos[right] == end
                and tokens[left] != _ABSORBED
            )
            if is_current and not should_drop(start + left, np.int64(piece)):
                tokens[left], tokens[right], next_pos[left], prev_pos[end] = (
                    piece,
                    _ABSORBED,
                    end,
                    left,
                )
                push_candidate(prev_pos[left], left)
                push_candidate(left, end)
        symbols[start : start + length] = tokens

    def _word_end(self, symbols: np.ndarray, position: int) -> int:
        """Return the first boundary at or after ``position`` that no piece can span."""
        while position < len(symbols):
            lookahead = symbols[position - 1 : position + WORDS_PER_CHUNK]
            if len(
                breaks := np.flatnonzero(
                    self._look_up(lookahead[:-1], lookahead[1:]) == _WORD_BREAK
                )
            ):
                return position + int(breaks[0])
            position += WORDS_PER_CHUNK
        return len(symbols)

    def encode(
        self, texts: list[str], seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as a list of piece ids. ``seeds`` holds one 64-bit seed per text."""
        prefixed = [f" {text}" if text else "" for text in texts]
        points = code_points("".join(prefixed))
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        symbols, stop = self._char_ids[points], 0
        while (start := stop) < len(symbols):
            stop = self._word_end(symbols, start + SYMBOLS_IN_STEP)
            local_offsets = np.clip(offsets, start, stop) - start
            salts = (
                np.repeat(seeds - offsets[:-1], np.diff(local_offsets))
                + np.arange(start, stop)
            ).view(np.uint64) * GOLDEN_RATIO_64
            self._merge(
                symbols[start:stop], local_offsets, salts, round(dropout * (1 << 32))
            )
        return self._spell_out(symbols, points, offsets)

    def _merge(
        self,
        symbols: np.ndarray,
        text_offsets: np.ndarray,
        salts: np.ndarray,
        threshold: int,
    ) -> None:
        # Split into words between characters that are not adjacent in any piece, since no merge can span them.
        entries = np.append(self._look_up(symbols[:-1], symbols[1:]), _WORD_BREAK)
        entries[text_offsets - 1] = _WORD_BREAK
        stops = np.flatnonzero(entries == _WORD_BREAK) + 1
        lengths = np.diff(stops, prepend=0)
        starts = stops - lengths

        def should_drop(position: np.ndarray, piece: np.ndarray) -> np.ndarray:
            return (
                hash_uint64(salts[position] ^ piece.view(np.uint64)) >> 32 < threshold
            )

        for lower, upper in pairwise(WORD_LENGTHS):
            bucket = np.flatnonzero((lengths > lower) & (lengths <= upper))
            for chunk_start in range(0, len(bucket), WORDS_PER_CHUNK):
                chunk = bucket[chunk_start : chunk_start + WORDS_PER_CHUNK]
                self._merge_short(
                    symbols, entries, should_drop, starts[chunk], lengths[chunk]
                )
        with np.errstate(over="ignore"):
            for word in np.flatnonzero(lengths > WORD_LENGTHS[-1]):
                self._merge_long(
                    symbols, should_drop, int(starts[word]), int(lengths[word])
                )

    def _spell_out(
        self, symbols: np.ndarray, points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return each text's piece ids after merging, applying byte fallback to unknown characters."""
        remaining = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols[remaining]
        offsets = np.searchsorted(remaining, offsets)
        if len(unknown := np.flatnonzero(ids == _UNKNOWN)):
            oov_points = points[remaining[unknown]]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], oov_points, "right"
            )
            ids = np.repeat(ids, sizes)
            offsets = lengths_to_offsets(sizes)[offsets]
            ids[ids == _UNKNOWN] = self._byte_ids[
                np.frombuffer(
                    oov_points.tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 bytes, skipping null, control and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._surfaces))
        )
        data, piece_offsets = flatten_bytes(self._surfaces.take(masked_ids))
        texts = unflatten_bytes(
            data,
            piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.removeprefix(b" ") for text in texts.to_pylist()], pa.binary()
        )
