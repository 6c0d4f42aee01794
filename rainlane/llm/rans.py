"""A static range asymmetric numeral system (rANS) codec for blocks of token ids.

Token ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has its own 64-bit state and
all lanes share one stream of 32-bit words, so each step encodes one token per lane in parallel
(Giesen, "Interleaved entropy coders", 2014). The block layout is little-endian:

- a header: magic bytes, CRC-32 of the frequency table, token count, lane count, steps per segment;
- a checkpoint per segment: its first word offset, the CRC-32 of its ids, and all lane states;
- the word stream;
- the CRC-32 of all the above.

Each segment can be decoded independently, starting from its checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
MAX_LANES = 1_024
SEGMENT_STEPS = 512

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIQII")
_STATE_LOWER_BOUND = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class FrequencyTable:
    """Token frequencies quantized to ``2**PRECISION`` slots.

    An id with zero frequency cannot be encoded.
    """

    def __init__(self, frequencies: np.ndarray | list[int]):
        self.slots = np.asarray(frequencies, np.uint64)
        if self.slots.sum() != 1 << PRECISION:
            raise ValueError(f"Frequencies must add up to 2**{PRECISION}")
        self.first_slot = np.cumsum(self.slots) - self.slots
        self.checksum = zlib.crc32(self.slots.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot per observed id and distribute the rest in proportion to ``counts``."""
        remaining_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"At most 2**{PRECISION} different ids can be coded")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table from slot index to token id."""
        return np.repeat(
            np.arange(len(self.slots), dtype=np.uint32), self.slots.astype(np.int64)
        )


def encode_block(
    ids: np.ndarray, table: FrequencyTable, segment_steps: int = SEGMENT_STEPS
) -> bytes:
    """Encode ``ids`` as a block. Encoding runs in reverse so that decoding can run forwards."""
    if not table.slots.take(ids).all():
        raise ValueError("The frequency table lacks an id")
    n_lanes = min(max(len(ids) // segment_steps, 1), MAX_LANES)
    padding = np.full(-len(ids) % n_lanes, table.slots.argmax(), ids.dtype)
    ids_by_step = np.concatenate([ids, padding]).reshape(-1, n_lanes)
    checkpoints = np.zeros(
        -(-len(ids_by_step) // segment_steps), _checkpoint_dtype(n_lanes)
    )

    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    n_words = 0
    for step in reversed(range(len(ids_by_step))):
        symbols = ids_by_step[step].astype(np.intp)
        frequencies = table.slots.take(symbols)
        renorm_lanes = np.flatnonzero(states >> (64 - PRECISION) >= frequencies)
        words.append(states.take(renorm_lanes).astype("<u4").tobytes())
        n_words += len(renorm_lanes)
        states[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(states, frequencies)
        states = (quotient << PRECISION) + remainder + table.first_slot.take(symbols)
        if step % segment_steps == 0:
            segment = ids[step * n_lanes : (step + segment_steps) * n_lanes].astype(
                "<u4"
            )
            checkpoints[step // segment_steps] = (n_words, zlib.crc32(segment), states)

    checkpoints["word"] = n_words - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, segment_steps)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the overlapping segments."""
    body = memoryview(block)[:-4]
    if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    magic, table_checksum, n_ids, n_lanes, segment_steps = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError(
            "The block has another format or another frequency table"
        )

    segment_size, stop = n_lanes * segment_steps, (
        n_ids if stop is None else min(stop, n_ids)
    )
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), -(-n_ids // segment_size), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    segments = [
        _decode_segment(
            checkpoints[i], words, min(segment_size, n_ids - i * segment_size), table
        )
        for i in range(start // segment_size, -(-stop // segment_size))
    ]
    n_skipped = start - start % segment_size
    return np.concatenate([np.empty(0, "<u4"), *segments])[
        start - n_skipped : stop - n_skipped
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    states = checkpoint["states"].astype(np.uint64)
    word_offset = int(checkpoint["word"])
    ids_by_step = np.empty((-(-n_ids // len(states)), len(states)), "<u4")
    for step_ids in ids_by_step:
        slot = states & ((1 << PRECISION) - 1)
        step_ids[:] = table.id_of_slot.take(slot.view(np.int64))
        symbols = step_ids.astype(np.intp)
        states = (
            table.slots.take(symbols) * (states >> PRECISION)
            + slot
            - table.first_slot.take(symbols)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        states[renorm_lanes] = (
            states.take(renorm_lanes) << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    ids = ids_by_step.ravel()[:n_ids]
    if zlib.crc32(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("A segment's ids do not match their checksum")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
