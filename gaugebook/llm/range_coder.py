"""An adaptive range coder for blocks of token ids, using a mixture of order-0, order-1 and order-2 predictions.

A block is split into *lanes* of consecutive ids. Each lane has its own coder and all lanes share one model, so each
vectorized step encodes one id per lane. The model is reset for every block, so blocks can be decoded independently.

Block layout (little-endian): the four ``MAGIC`` bytes; 32-bit integers for the id count, lane count, alphabet size and
CRC-32 of the ids; the coders' 32-bit words in the order the decoder reads them; the CRC-32 of all preceding bytes.
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import lengths_to_offsets

MAGIC = b"GBT1"
MAX_ID = 2**20 - 1
MAX_LANES = 4096
MIN_IDS_PER_LANE = 256

_HEADER_FORMAT = "<4s4I"
_WEIGHT_BITS = 8
_PAIR_SLOTS = 2**17
_PAIR_MULTIPLIER = 40_503
_STEPS_BETWEEN_REFRESHES = 64
_ROWS_PER_TILE = 64
_WORD_BITS = np.uint64(32)
_MIN_RANGE = np.uint64(2**32)
# A mixer context combines the two predictions' confidences and whether they agree. Each has its own mixing weights.
_N_CONTEXTS = 4 * 4 * 2


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids between 0 and ``MAX_ID``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"Token ids must lie between 0 and {MAX_ID}")
    n_lanes = min(MAX_LANES, max(1, len(ids) // MIN_IDS_PER_LANE))
    alphabet_size = int(ids.max(initial=0)) + 1
    model = _ContextMixingModel(alphabet_size, n_lanes)
    encoder = _Encoder(n_lanes)
    lanes = np.pad(ids, (0, -len(ids) % n_lanes)).reshape(n_lanes, -1)
    for step in _transpose_tiled(lanes):
        encoder.narrow(*model.observe(model.predict(), step), model.total_bits)
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        len(ids),
        n_lanes,
        alphabet_size,
        zlib.crc32(ids.astype("<u4")),
    )
    body = header + encoder.finish().astype("<u4").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block to uint32 ids, verifying the checksums of both the encoded bytes and the decoded ids."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(MAGIC) or struct.pack("<I", zlib.crc32(body)) != checksum:
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    _, n_ids, n_lanes, alphabet_size, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    model = _ContextMixingModel(alphabet_size, n_lanes)
    decoder = _Decoder(
        np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER_FORMAT)), n_lanes
    )
    steps = np.empty((-(-n_ids // n_lanes), n_lanes), "<u4")
    for step in steps:
        mixture = model.predict()
        step[:] = decoded_ids = model.locate(mixture, decoder.targets(model.total_bits))
        decoder.narrow(*model.observe(mixture, decoded_ids))
    ids = _transpose_tiled(steps).ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids


def _transpose_tiled(ids: np.ndarray) -> np.ndarray:
    """Transpose a matrix one tile of rows at a time for CPU cache locality."""
    transposed = np.empty(ids.shape[::-1], "<u4")
    for row in range(0, len(ids), _ROWS_PER_TILE):
        transposed[:, row : row + _ROWS_PER_TILE] = ids[row : row + _ROWS_PER_TILE].T
    return transposed


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis at indices known to be in bounds. Clipping is faster than bounds checking."""
    return table.take(indices, axis=-1, mode="clip")


class _MixtureDistribution(NamedTuple):
    """Each lane's next-id distribution: order-0 frequencies times ``scale``, plus a point mass on two predicted ids.

    ``situation`` is the mixer context. ``guesses`` (the predicted ids), ``confidences`` and ``masses`` have one row
    for order 1 and one for order 2.
    """

    situation: np.ndarray
    scale: np.ndarray
    guesses: np.ndarray
    confidences: np.ndarray
    masses: np.ndarray


class _ContextMixingModel:
    """Mixes id frequencies (order 0) with predictions from the previous id (order 1) and previous two ids (order 2).

    Integer-only arithmetic lets the decoder reproduce the model exactly on any platform. Predictions are updated at
    every step, while frequencies and mixing weights are refreshed at increasing intervals.

    Each id needs several random memory reads, so the tables are kept small: all intervals up to ``MAX_ID`` fit in
    32 bits.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._alphabet = alphabet_size
        self._frequency_bits = alphabet_size.bit_length() + 3
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        # One entry per context (order 1, then order 2): the predicted id, with its confidence in the low two bits.
        self._followers = np.zeros(alphabet_size + _PAIR_SLOTS, np.uint32)
        self._contexts = np.repeat(
            np.array([[0], [alphabet_size]], np.intp), n_lanes, axis=1
        )
        self._last = np.zeros(n_lanes, np.uint32)
        self._id_counts = np.zeros(alphabet_size, np.int64)
        self._outcome_counts = np.tile([8, 1, 1, 0], _N_CONTEXTS)
        self._recent_ids: list[np.ndarray] = []
        self._recent_outcomes: list[np.ndarray] = []
        self._n_steps = 0
        self._rebuild()

    def predict(self) -> _MixtureDistribution:
        """Return the distribution of the next id in each lane."""
        entries = _take_unchecked(self._followers, self._contexts)
        predictions = entries >> 2
        confidences = entries.astype(np.uint8) & 3
        mixer_context = (
            8 * confidences[0]
            + 2 * confidences[1]
            + (predictions[0] == predictions[1]).view(np.uint8)
        )
        weights = _take_unchecked(self._weights, mixer_context)
        return _MixtureDistribution(
            mixer_context, weights[0], predictions, confidences, weights[1:]
        )

    def locate(self, mixture: _MixtureDistribution, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets. A prediction's mass is at the start of its interval."""
        if self._id_at is None:
            all_ids = np.arange(
                self._alphabet, dtype=np.min_scalar_type(self._alphabet)
            )
            self._id_at = np.repeat(all_ids, np.diff(self._bounds))
        starts = mixture.scale * _take_unchecked(self._bounds, mixture.guesses)
        is_order1_first = mixture.guesses[0] <= mixture.guesses[1]
        starts[0] += mixture.masses[1] * ~is_order1_first
        starts[1] += mixture.masses[0] * is_order1_first
        mass_below = np.minimum(np.maximum(targets, starts) - starts, mixture.masses)
        return _take_unchecked(
            self._id_at, (targets - mass_below[0] - mass_below[1]) // mixture.scale
        ).astype(np.uint32)

    def observe(
        self, mixture: _MixtureDistribution, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ids and return the start and size of their intervals under ``mixture``."""
        indices = ids.astype(np.intp)
        hits = mixture.guesses == ids
        low = _take_unchecked(self._bounds, indices)
        high = _take_unchecked(self._bounds[1:], indices)
        mass_below = mixture.masses * (mixture.guesses < ids)
        hit_mass = mixture.masses * hits
        start = mixture.scale * low + mass_below[0] + mass_below[1]
        size = mixture.scale * (high - low) + hit_mass[0] + hit_mass[1]
        self._learn_followers(mixture, ids, hits)
        self._count(
            ids,
            4 * mixture.situation + 2 * hits[0].view(np.uint8) + hits[1].view(np.uint8),
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def _learn_followers(
        self, mixture: _MixtureDistribution, ids: np.ndarray, hits: np.ndarray
    ) -> None:
        """Increment confidence on a hit (saturating at 3) and decrement it on a miss.

        A prediction whose confidence is already 0 is replaced with the observed id.
        """
        should_replace = mixture.confidences == 0
        increments = hits & (mixture.confidences != 3)
        decrements = ~(hits | should_replace)
        entries = (mixture.guesses + (ids - mixture.guesses) * should_replace) << 2
        entries |= (
            mixture.confidences + increments.view(np.uint8) - decrements.view(np.uint8)
        )
        self._followers[self._contexts.ravel()] = entries.ravel()
        self._contexts[0] = ids
        self._contexts[1] = self._alphabet + (
            (self._last * _PAIR_MULTIPLIER + ids) & (_PAIR_SLOTS - 1)
        )
        self._last = ids

    def _count(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self._recent_ids.append(ids)
        self._recent_outcomes.append(outcome)
        self._n_steps += 1
        if len(self._recent_ids) >= min(_STEPS_BETWEEN_REFRESHES, 0.75 * self._n_steps):
            self._id_counts += np.bincount(
                np.concatenate(self._recent_ids), minlength=len(self._id_counts)
            )
            self._outcome_counts += np.bincount(
                np.concatenate(self._recent_outcomes), minlength=4 * _N_CONTEXTS
            )
            self._recent_ids, self._recent_outcomes = [], []
            self._rebuild()

    def _rebuild(self) -> None:
        """Rescale the counts to the coder's precision and weight each order by its hit rate."""
        smoothed = 16 * self._id_counts + 1
        frequencies = (
            1 + smoothed * (2**self._frequency_bits - len(smoothed)) // smoothed.sum()
        )
        self._bounds = lengths_to_offsets(frequencies).astype(np.uint32)
        # The inverse CDF table is built lazily because only the decoder needs it.
        self._id_at = None

        neither, only_order2, only_order1, both = self._outcome_counts.reshape(
            _N_CONTEXTS, 4
        ).T
        total = neither + only_order2 + only_order1 + both
        weight1, weight2 = (
            (2**_WEIGHT_BITS - 1) * hits // total
            for hits in (only_order1, only_order2 + both)
        )
        scale = 2**_WEIGHT_BITS - weight1 - weight2
        self._weights = np.array(
            [scale, weight1 << self._frequency_bits, weight2 << self._frequency_bits],
            np.uint32,
        )


class _Encoder:
    """One 64-bit range coder per lane. A lane emits the top word of its interval when the range falls below 2**32."""

    def __init__(self, n_lanes: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, 2**64 - 1, np.uint64)
        # Two placeholders per lane, then the words in emission order. Each word links to its lane's previous word.
        self._words = np.zeros(4 * n_lanes, np.uint64)
        self._before = np.arange(4 * n_lanes) - n_lanes
        self._latest = np.arange(n_lanes, 2 * n_lanes)
        self._n_words = 2 * n_lanes

    def narrow(
        self, start: np.ndarray, size: np.ndarray, total_bits: np.uint64
    ) -> None:
        unit = self._range >> total_bits
        increment = unit * start
        self._low += increment
        self._words[
            _take_unchecked(self._latest, np.flatnonzero(self._low < increment))
        ] += np.uint64(1)
        self._range = unit * size
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        self._emit(lanes)
        self._range[lanes] = _take_unchecked(self._range, lanes) << _WORD_BITS

    def finish(self) -> np.ndarray:
        """Flush all lanes, propagate carries to earlier words in each lane and return the words in decoding order."""
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        words = self._words[: self._n_words]
        overflowed = np.flatnonzero(words >= _MIN_RANGE)
        while len(overflowed):
            words[overflowed] -= _MIN_RANGE
            prev_indices = self._before[overflowed]
            words[prev_indices] += np.uint64(1)
            overflowed = prev_indices[words[prev_indices] >= _MIN_RANGE]
        # The decoder reads two words ahead in each lane, so move every word two positions earlier within its lane.
        n_placeholders = 2 * len(self._low)
        ordered = np.empty(len(words) - n_placeholders, np.uint32)
        ordered[
            _take_unchecked(self._before, self._before[n_placeholders : len(words)])
        ] = words[n_placeholders:].astype(np.uint32)
        return ordered

    def _emit(self, lanes: np.ndarray) -> None:
        start = self._n_words
        stop = self._n_words + len(lanes)
        if stop > len(self._words):
            self._words, self._before = (
                np.pad(values, (0, stop)) for values in (self._words, self._before)
            )
        low = _take_unchecked(self._low, lanes)
        self._words[start:stop], self._before[start:stop] = (
            low >> _WORD_BITS,
            _take_unchecked(self._latest, lanes),
        )
        self._low[lanes], self._latest[lanes] = low << _WORD_BITS, np.arange(
            start, stop
        )
        self._n_words = stop


class _Decoder:
    """Mirrors the range updates of ``_Encoder``, tracking the code value's offset from each lane's lower bound."""

    def __init__(self, words: np.ndarray, n_lanes: int):
        self._words, self._n_read = words, 2 * n_lanes
        self._above = (
            words[:n_lanes].astype(np.uint64) << _WORD_BITS
            | words[n_lanes : 2 * n_lanes]
        )
        self._range = self._unit = np.full(n_lanes, 2**64 - 1, np.uint64)

    def targets(self, total_bits: np.uint64) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._above // self._unit).astype(np.uint32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._above -= self._unit * start
        self._range = self._unit * size
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        words = self._words[self._n_read : self._n_read + len(lanes)]
        self._above[lanes] = _take_unchecked(self._above, lanes) << _WORD_BITS | words
        self._range[lanes] = _take_unchecked(self._range, lanes) << _WORD_BITS
        self._n_read += len(lanes)
