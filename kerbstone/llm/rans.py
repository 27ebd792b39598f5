"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

A block is split into spans. Within a span, up to `LANES` coders interleave their 32-bit words in
a single stream (Duda, "Asymmetric Numeral Systems"; Giesen, "Interleaved Entropy Coders").
Each span starts at a checkpoint, so decoding is vectorized across spans, with one array row per span.

Block layout (little-endian):

    u32 ids, u32 spans, u32 lanes, u32 CRC-32 of the frequency table
    u64 state[spans][lanes], u32 first_word[spans]     the checkpoints
    u32 CRC-32 of each span's ids [spans]
    u32 words[]
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
LANES = 64
TOKENS_PER_LANE = 512

_HEADER_FORMAT = "<4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Renormalization keeps coder states between this bound and 2**63.
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlock(ValueError):
    """Raised when a stored block does not decode to the original data."""


class FrequencyTable:
    """Frequencies indexed by token id. They sum to 2**PRECISION_BITS, unless all are zero."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype("<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize `counts` into a table in which every observed id has a nonzero frequency."""
        is_observed = counts > 0
        free_slots = (1 << PRECISION_BITS) - is_observed.sum()
        if free_slots < 0:
            raise ValueError(
                f"at most {1 << PRECISION_BITS} different ids can be coded"
            )
        frequencies = is_observed + np.floor(
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        if is_observed.any():
            frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table mapping each of the 2**PRECISION_BITS slots to its token id."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype="<u4"),
            self.frequencies.astype(np.int64),
        )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a non-empty array of `ids` as a block. Every id must have a nonzero frequency in `table`."""
    num_lanes = min(LANES, -(-len(ids) // TOKENS_PER_LANE))
    num_spans = -(-len(ids) // (num_lanes * TOKENS_PER_LANE))
    num_steps = -(-len(ids) // (num_lanes * num_spans))
    grid = np.full((num_spans, num_steps, num_lanes), table.frequencies.argmax(), "<u4")
    grid.ravel()[: len(ids)] = ids

    states = np.full((num_spans, num_lanes), _STATE_LOWER_BOUND, "<u8")
    words = np.empty(grid.shape, "<u4")
    flush_mask = np.empty(grid.shape, np.bool_)
    with np.errstate(divide="raise"):
        for step in reversed(range(num_steps)):
            symbols = grid[:, step].astype(np.intp)
            frequency = table.frequencies.take(symbols)
            words[:, step] = states
            flush_mask[:, step] = needs_renorm = states >= frequency << (
                63 - PRECISION_BITS
            )
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (
                (quotient << PRECISION_BITS) + remainder + table.starts.take(symbols)
            )

    word_counts = np.array([np.count_nonzero(span) for span in flush_mask])
    word_offsets = (np.cumsum(word_counts) - word_counts).astype("<u4")
    checksums = np.array([zlib.crc32(span) for span in grid], "<u4")
    stream = words.ravel().compress(flush_mask.ravel())
    header = struct.pack(_HEADER_FORMAT, len(ids), num_spans, num_lanes, table.checksum)
    return b"".join([header, states, word_offsets, checksums, stream])


def decode_block(block: bytes | memoryview, table: FrequencyTable) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlock` on a frequency table or checksum mismatch."""
    num_ids, num_spans, num_lanes, table_checksum = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    if table_checksum != table.checksum:
        raise CorruptBlock("the block was written with another frequency table")
    states = np.frombuffer(block, "<u8", num_spans * num_lanes, _HEADER_BYTES).reshape(
        num_spans, num_lanes
    )
    payload = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + states.nbytes).copy()
    word_offsets, checksums, words = np.split(payload, [num_spans, 2 * num_spans])

    last_read = word_offsets.astype(np.int64)[:, None] - 1
    grid = np.empty(
        (num_spans, -(-num_ids // (num_lanes * num_spans)), num_lanes), "<u4"
    )
    for step in range(grid.shape[1]):
        slots = states & ((1 << PRECISION_BITS) - 1)
        grid[:, step] = symbols = table.id_of_slot.take(slots.view(np.int64)).astype(
            np.intp
        )
        states = (
            table.frequencies.take(symbols) * (states >> PRECISION_BITS)
            + slots
            - table.starts.take(symbols)
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        read_positions = last_read + np.cumsum(needs_renorm, axis=1)
        renorm_indices = np.flatnonzero(needs_renorm)
        states.put(
            renorm_indices,
            states.take(renorm_indices) << 32
            | words.take(read_positions.take(renorm_indices), mode="clip"),
        )
        last_read = read_positions[:, -1:]

    if (states != _STATE_LOWER_BOUND).any() or [
        zlib.crc32(span) for span in grid
    ] != checksums.tolist():
        raise CorruptBlock("the decoded ids do not match their checksums")
    return grid.ravel()[:num_ids]
