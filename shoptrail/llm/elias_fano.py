"""Elias-Fano coding of ascending integers: about 2 + log2(range / count) bits each, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, first value, number of low bits, and byte length of the high bits.
_HEADER = struct.Struct("<IqBI")
# Sampling interval of the select directory, which stores the position of every Nth set bit.
_SELECT_STEP = 256


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (end + 7) // 8], bitorder="little")[
        start % 8 :
    ][: end - start]


@dataclass(frozen=True)
class EliasFano:
    """A sequence encoded as offsets from `first`, with low bits stored verbatim and high bits in unary."""

    count: int
    first: int
    low_bits: int
    directory: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of 64-bit integers."""
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the values must be in ascending order")
        offsets = (values - values[0]).view(np.uint64)
        low_bits = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        lows = (offsets[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(
            bool
        )
        set_bits = (offsets >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits[-1] + 1, bool)
        highs[set_bits] = True
        return cls(
            len(values),
            int(values[0]),
            low_bits,
            set_bits[::_SELECT_STEP].astype("<u4"),
            _pack_bits(lows),
            _pack_bits(highs),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.first, self.low_bits, len(self.highs))
        return b"".join(
            [
                header,
                self.directory.tobytes(),
                self.lows.tobytes(),
                self.highs.tobytes(),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, first, low_bits, high_bytes = _HEADER.unpack_from(data)
        directory = np.frombuffer(data, "<u4", -(-count // _SELECT_STEP), _HEADER.size)
        lows = np.frombuffer(
            data, np.uint8, -(-count * low_bits // 8), _HEADER.size + directory.nbytes
        )
        highs = np.frombuffer(
            data, np.uint8, high_bytes, _HEADER.size + directory.nbytes + lows.nbytes
        )
        return cls(count, first, low_bits, directory, lows, highs)

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices [start, end), scanning only between the enclosing directory entries."""
        if not 0 <= start < end <= self.count:
            raise IndexError(f"no values {start} to {end} among {self.count}")
        start_block = start // _SELECT_STEP
        end_block = -(-end // _SELECT_STEP)
        start_bit = int(self.directory[start_block])
        end_bit = (
            int(self.directory[end_block])
            if end_block < len(self.directory)
            else 8 * len(self.highs)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))[
                start % _SELECT_STEP :
            ][: end - start]
        )
        highs = (set_bits - np.arange(start, end)).astype(np.uint64)
        lows = _unpack_bits(
            self.lows, start * self.low_bits, end * self.low_bits
        ).reshape(end - start, self.low_bits)
        lows = (
            lows.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(axis=1)
        return (highs << self.low_bits | lows).view(np.int64) + self.first
