"""Lossless compression of a block of token ids using context mixing and range coding.

The previous two ids (order 2) and the previous id (order 1) each predict the next id, with the
running id frequencies (order 0) as a fallback. The three are mixed with weights learned from
their hit rates at the same confidence. The model is reset for every block, so blocks can be
decoded independently.

A block is split into lanes of consecutive ids that advance in lockstep and share the model. Each
lane has its own range coder, which lets NumPy vectorize over thousands of ids per step.

Layout, little-endian: the magic ``WRC1``; as uint32 the CRC-32 of the remaining bytes, the number
of ids, the vocabulary size and the CRC-32 of the ids; each lane's word count as uint16;
then the lanes' 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from wardlake.llm.words import lengths_to_offsets

MAX_VOCABULARY = 1 << 19

_MAGIC = b"WRC1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
# Each lane adds about eight bytes of overhead, so short blocks use fewer lanes at a cost in speed.
_FASTEST_LANES = 8000
_SHORTEST_LANE = 256
_LONGEST_LANE = 32_768
_SLOT_BITS = 20
_WEIGHT_BITS = 10
_CONTEXT_BITS = 17
_TOTAL_BITS = _SLOT_BITS + _WEIGHT_BITS
_EARLY_REFRESHES = (1, 4, 16, 48)
_REFRESH_STEPS = 128
_WORD_BASE = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max

# A prediction is stored as id * 4 + confidence. The mixer state encodes both confidences and
# whether the two orders agree.
_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids don't match their checksum."""


class _ContextMixer:
    """The adaptive model, updated identically by the encoder and the decoder.

    The coding range is ordered by id. Each id has an order-0 interval, and a predicted id's
    interval is extended at the start by the weight of the order that predicted it.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self.counts = np.zeros(vocab_size, np.int64)
        self.outcomes = np.ones((_STATES, 4), np.int64)
        self.tables = np.zeros(vocab_size, np.int32), np.zeros(
            1 << _CONTEXT_BITS, np.int32
        )
        self.contexts = np.zeros(n_lanes, np.intp), np.zeros(n_lanes, np.intp)
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Recompute non-zero integer frequencies and weights from the observed counts."""
        smoothed_counts = self.counts * 16 + 1
        sizes = (
            1
            + smoothed_counts
            * ((1 << _SLOT_BITS) - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self.sizes, self.starts = sizes.astype(np.int32), lengths_to_offsets(
            sizes
        ).astype(np.int32)
        self.id_of_slot = None
        neither, order1_only, order2_only, both = self.outcomes.T
        totals = neither + order1_only + order2_only + both
        max_weight = (1 << _WEIGHT_BITS) - 1
        hit_counts = order1_only, order2_only + both
        self.weights = [
            ((hits * max_weight // totals) << _SLOT_BITS).astype(np.int32)
            for hits in hit_counts
        ]

    def predict(self) -> None:
        self.entries = [
            table.take(context) for table, context in zip(self.tables, self.contexts)
        ]
        order1_entry, order2_entry = self.entries
        self.guesses = order1_entry >> 2, order2_entry >> 2
        agreement_bit = (self.guesses[0] == self.guesses[1]).view(np.uint8) << 4
        self.state = (
            (order1_entry & 3) | (order2_entry & 3) << 2 | agreement_bit
        ).astype(np.intp)
        self.bonuses = [weights.take(self.state) for weights in self.weights]
        self.scale = (
            (1 << _TOTAL_BITS) - self.bonuses[0] - self.bonuses[1]
        ) >> _SLOT_BITS

    def id_at(self, point: np.ndarray) -> np.ndarray:
        """Return, for each lane, the id whose interval contains ``point``."""
        (order1_id, order2_id), (order1_bonus, order2_bonus) = (
            self.guesses,
            self.bonuses,
        )
        order1_start = self.scale * self.starts.take(order1_id) + order2_bonus * (
            order2_id < order1_id
        )
        order2_start = self.scale * self.starts.take(order2_id) + order1_bonus * (
            order1_id <= order2_id
        )
        bonus_below = np.minimum(
            np.maximum(point, order1_start) - order1_start, order1_bonus
        )
        bonus_below += np.minimum(
            np.maximum(point, order2_start) - order2_start, order2_bonus
        )
        if self.id_of_slot is None:
            ids = np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes)))
            self.id_of_slot = np.repeat(ids, self.sizes)
        slots = ((point - bonus_below) / self.scale).astype(np.intp)
        return self.id_of_slot.take(slots, mode="clip")

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coding interval (start, size) of each lane's id and update the model."""
        index = ids.astype(np.intp)
        start = self.scale * self.starts.take(index)
        size = self.scale * self.sizes.take(index)
        outcome = self.state << 2
        replacement_entry = ids << 2
        for order, (predicted_ids, bonus) in enumerate(zip(self.guesses, self.bonuses)):
            hit = predicted_ids == ids
            entry = self.entries[order]
            start += bonus * (predicted_ids < ids)
            size += bonus * hit
            outcome += hit.view(np.uint8) * (order + 1)
            # Majority vote: a hit increments the confidence and a miss decrements it. A miss at
            # zero confidence replaces the prediction.
            confidence, miss = entry & 3, ~hit
            updated_entry = entry + (
                (hit & (confidence < 3)).view(np.int8) - miss.view(np.int8)
            )
            updated_entry += (replacement_entry - updated_entry) * (
                miss & (confidence == 0)
            )
            self.tables[order][self.contexts[order]] = updated_entry
        self.contexts = index, (self.contexts[0] * 0x9E3779B1 + index) & (
            (1 << _CONTEXT_BITS) - 1
        )
        np.add.at(self.counts, index, 1)
        self.outcomes += np.bincount(outcome, minlength=4 * _STATES).reshape(_STATES, 4)
        self.steps += 1
        if self.steps in _EARLY_REFRESHES or self.steps % _REFRESH_STEPS == 0:
            self._refresh()
        return start.astype(np.uint64), size.astype(np.uint64)


def _shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and of ids per lane. The block is zero-padded to fit."""
    n_lanes = max(
        1, min(n_ids // _SHORTEST_LANE, _FASTEST_LANES), -(-n_ids // _LONGEST_LANE)
    )
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids in the range 0 to ``vocab_size - 1`` as a self-contained block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"the vocabulary must have 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError("an id lies outside the vocabulary")
    n_lanes, n_steps = _shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    mixer = _ContextMixer(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_RANGE)
    # One column of words per lane. Carries go into the lane's last word and are propagated below.
    words = np.zeros((n_steps + 2) * n_lanes, np.uint64)
    next_word = np.arange(n_lanes)
    for step_ids in padded.reshape(n_lanes, n_steps).T.copy():
        mixer.predict()
        start, size = mixer.accept(step_ids)
        unit = width >> _TOTAL_BITS
        start *= unit
        low += start
        width = unit * size
        words[next_word[(low < start).nonzero()[0]] - n_lanes] += 1
        renorm_lanes = (width < _WORD_BASE).nonzero()[0]
        pos = next_word[renorm_lanes]
        prev_low = low[renorm_lanes]
        words[pos], low[renorm_lanes], next_word[renorm_lanes] = (
            prev_low >> 32,
            prev_low << 32,
            pos + n_lanes,
        )
        width[renorm_lanes] <<= 32
    words[next_word], words[next_word + n_lanes] = low >> 32, low % _WORD_BASE
    lengths = next_word // n_lanes + 2
    lane_words = words.reshape(-1, n_lanes)[: lengths.max()]
    for row in range(len(lane_words) - 1, 0, -1):
        lane_words[row - 1] += lane_words[row] >> 32
    payload = lane_words.astype("<u4").T[np.arange(len(lane_words)) < lengths[:, None]]
    header = _HEADER.pack(len(ids), vocab_size, _checksum(ids))
    body = header + lengths.astype("<u2").tobytes() + payload.tobytes()
    return _FRAME.pack(_MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = memoryview(block)[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    n_ids, vocab_size, checksum = _HEADER.unpack_from(body)
    n_lanes, n_steps = _shape(n_ids)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * n_lanes).astype(
        np.uint64
    )
    next_word = (
        lengths_to_offsets(np.frombuffer(body, "<u2", n_lanes, _HEADER.size))[:-1] + 2
    )
    code_offset = words[next_word - 2] << 32 | words[next_word - 1]
    width = np.full(n_lanes, _FULL_RANGE)
    mixer = _ContextMixer(vocab_size, n_lanes)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        mixer.predict()
        unit = width >> _TOTAL_BITS
        step_ids[:] = mixer.id_at((code_offset // unit).astype(np.int32))
        start, size = mixer.accept(step_ids)
        code_offset -= unit * start
        width = unit * size
        renorm_lanes = (width < _WORD_BASE).nonzero()[0]
        pos = next_word[renorm_lanes]
        code_offset[renorm_lanes], next_word[renorm_lanes] = (
            code_offset[renorm_lanes] << 32 | words[pos],
            pos + 1,
        )
        width[renorm_lanes] <<= 32
    ids = decoded.T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids
