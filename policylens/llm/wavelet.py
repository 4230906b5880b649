"""The wavelet matrix of Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit,
after stably partitioning the values by the previous plane's bit, zeros first. Rank (counting bits)
maps a position down the planes, and select (finding the n-th bit) maps it back up.
"""

from dataclasses import dataclass

import numpy as np

# One 32-bit count per 512 bits makes the rank directory a sixteenth of the planes' size.
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in `blocks` of 64-bit words. `directory` counts the ones before each block."""

    length: int
    blocks: np.ndarray
    directory: np.ndarray

    @staticmethod
    def of(bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        blocks = (
            np.pad(packed, (0, n_bytes - len(packed)))
            .view("<u8")
            .reshape(-1, _BLOCK_WORDS)
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return BitPlane(
            len(bits), blocks, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    @staticmethod
    def from_bytes(length: int, data: bytes) -> "BitPlane":
        blocks = np.frombuffer(data, "<u8", (length // _BLOCK_BITS + 1) * _BLOCK_WORDS)
        directory = np.frombuffer(data, "<u4", offset=blocks.nbytes)
        return BitPlane(length, blocks.reshape(-1, _BLOCK_WORDS), directory)

    def to_bytes(self) -> bytes:
        return self.blocks.tobytes() + self.directory.tobytes()

    def bits(self) -> np.ndarray:
        packed = self.blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions // 8] >> (positions % 8) & 1

    def rank(self, bit: int | np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position in `ends`."""
        block_indices, bit_offsets = np.divmod(ends, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        )
        words = self.blocks[block_indices] << (64 - prefix_bits).astype(np.uint64)
        n_ones = self.directory[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, n_ones, ends - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        block_starts = np.arange(len(self.directory)) * _BLOCK_BITS
        block_ranks = self.directory if bit else block_starts - self.directory
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        for step in _BLOCK_BITS >> np.arange(1, _BLOCK_BITS.bit_length()):
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    @property
    def zeros(self) -> int:
        return int(self.rank(0, np.array([self.length]))[0])

    def below(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map the first `bit` at or after each position to its position in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    planes: list[BitPlane]

    @staticmethod
    def of(values: np.ndarray) -> "WaveletMatrix":
        max_value = max(int(values.max(initial=0)), 1)
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return WaveletMatrix(planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition."""
        decoded = np.zeros(
            self.planes[0].length, np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            n_zeros = plane.zeros
            reordered = np.empty_like(decoded)
            reordered[np.flatnonzero(~bits)] = decoded[:n_zeros]
            reordered[np.flatnonzero(bits)] = decoded[n_zeros:] | 1 << shift
            decoded = reordered
        return decoded

    def access(self, positions: np.ndarray) -> np.ndarray:
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.below(bits, positions)
        return values

    def count(self, value: int) -> int:
        return len(self._bottom_range(value))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        bottom_range = self._bottom_range(value)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, value: int) -> range:
        """Return the contiguous range that `value` occupies after the final stable partition."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].length])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.below(value >> (len(self.planes) - level) & 1, bounds)
        return range(*bounds.tolist())
