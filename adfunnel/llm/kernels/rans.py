"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token n of a block belongs to lane n mod lanes, and all lanes advance together. Each lane has a
64-bit state, and they share one stream of 32-bit words. The block layout (little-endian) is:

    header       "rANS", number of lanes (u32), number of tokens (u64)
    checkpoints  one per 512 steps: stream offset (u64), CRC-32 of the tokens up to the
                 next checkpoint (u32), the state of every lane (u64 each)
    stream       u32 words
    trailer      CRC-32 of all preceding bytes (u32)

Decoding can start at any checkpoint, and needs only the block and the frequency table.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

MAGIC = b"rANS"
HEADER = "<4sIQ"
HEADER_BYTES = struct.calcsize(HEADER)
TRAILER_BYTES = 4
PRECISION = 20
N_SLOTS = 1 << PRECISION
WORD_BITS = 32
STATE_LOWER_BOUND = 1 << 31
CHECKPOINT_STEPS = 512
MAX_LANES = 2048


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``N_SLOTS``. Nonzero counts get at least one slot."""
    nonzero = counts > 0
    if nonzero.sum() > N_SLOTS:
        raise ValueError(f"more than {N_SLOTS} distinct tokens")
    frequencies = (counts / max(counts.sum(), 1) * (N_SLOTS - nonzero.sum())).astype(
        np.int64
    ) + nonzero
    frequencies[counts.argmax()] += N_SLOTS - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("place", "<u8"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))])


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(TRAILER_BYTES, "little")


class RansCodec:
    """Encodes and decodes blocks under one frequency table, as made by ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray | list[int]):
        self.frequencies = np.asarray(frequencies).astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def slot_tokens(self) -> np.ndarray:
        tokens = np.arange(len(self.frequencies), dtype=np.int32)
        return np.repeat(tokens, self.frequencies.astype(np.int64))

    def encode(self, tokens: np.ndarray) -> bytes:
        """Encode tokens as a block, in reverse so that they decode in their original order."""
        n_lanes = min(MAX_LANES, max(1, len(tokens) // CHECKPOINT_STEPS))
        interval = n_lanes * CHECKPOINT_STEPS
        checkpoints = np.zeros(-(-len(tokens) // interval), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        words, n_words = [], 0
        for start in reversed(range(0, len(tokens), n_lanes)):
            step_tokens = tokens[start : start + n_lanes].astype(np.intp)
            words.append(self._push(states[: len(step_tokens)], step_tokens))
            n_words += len(words[-1])
            if start % interval == 0:
                crc = zlib.crc32(tokens[start : start + interval].astype("<u4"))
                checkpoints[start // interval] = n_words, crc, states
        checkpoints["place"] = n_words - checkpoints["place"]
        header = struct.pack(HEADER, MAGIC, n_lanes, len(tokens))
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + _crc_trailer(body)

    def _push(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Encode one token into each state and return the words emitted by renormalization."""
        frequencies = self.frequencies[tokens]
        if not frequencies.all():
            raise ValueError("the frequency table lacks a token")
        renorm_lanes = np.flatnonzero(states >> (63 - PRECISION) >= frequencies)
        words = states[renorm_lanes].astype("<u4")
        states[renorm_lanes] >>= WORD_BITS
        states += (
            states // frequencies * (N_SLOTS - frequencies) + self.first_slots[tokens]
        )
        return words

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode tokens ``start`` to ``stop``, resuming from the nearest preceding checkpoint."""
        body = memoryview(block)[:-TRAILER_BYTES]
        if block[:4] != MAGIC or _crc_trailer(body) != block[-TRAILER_BYTES:]:
            raise ValueError("a token block is damaged")
        _, n_lanes, n_tokens = struct.unpack_from(HEADER, body)
        interval, stop = n_lanes * CHECKPOINT_STEPS, n_tokens if stop is None else stop
        n_checkpoints = -(-n_tokens // interval)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), n_checkpoints, HEADER_BYTES
        )
        stream = np.frombuffer(body[HEADER_BYTES + checkpoints.nbytes :], "<u4")
        chunks = [
            self._resume(checkpoints[i], stream, min(interval, n_tokens - i * interval))
            for i in range(start // interval, -(-stop // interval))
        ]
        return np.concatenate([np.empty(0, "<i4"), *chunks])[start % interval :][
            : stop - start
        ]

    def _resume(
        self, checkpoint: np.void, stream: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        offset = int(checkpoint["place"])
        lane_states = checkpoint["states"].copy()
        tokens = np.empty(n_tokens, "<i4")
        for start in range(0, n_tokens, len(lane_states)):
            states = lane_states[: n_tokens - start]
            slots = states & (N_SLOTS - 1)
            step_tokens = self.slot_tokens[slots.view(np.int64)].astype(np.intp)
            tokens[start : start + len(step_tokens)] = step_tokens
            states >>= PRECISION
            states *= self.frequencies[step_tokens]
            states += slots - self.first_slots[step_tokens]
            renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
            if offset + len(renorm_lanes) > len(stream):
                break
            states[renorm_lanes] = (
                states[renorm_lanes] << WORD_BITS
                | stream[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(tokens) != checkpoint["crc"]:
            raise ValueError("a token block doesn't belong to this frequency table")
        return tokens
