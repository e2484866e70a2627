"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into chunks of bits, least significant first. Level 1 holds the first chunk of every value, level 2
the second chunk of those that need one, and so on. A level's continuation bitmap marks the values that have another
chunk, and the count of set bits before a value (its rank) is its index in the next level. A rank directory gives that
count in constant time.

The binary format is little-endian. The header holds the magic bytes, the number of levels (4 bytes), and each level's
chunk width (4 bytes) and chunk count (8 bytes). Each level then stores its bit-packed chunks and, except for the last
level, its bitmap and rank directory, which holds the 4-byte count of set bits before every 512th bit.
"""

import struct
from collections.abc import Callable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

_MAGIC = b"DAC1"
_HEADER = "<4sI"
_LEVEL = "<IQ"
_RANK_BLOCK = 512
# Per-value overhead of a level's bitmap and rank directory, in bits.
_CONTINUATION_BITS = 1 + 32 / _RANK_BLOCK


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2^32 unsigned 32-bit integers, using the chunk widths that minimise the encoded size."""
    remaining = values.astype("<u4")
    widths = find_optimal_widths(remaining)
    header = [struct.pack(_HEADER, _MAGIC, len(widths))]
    sections = []
    for level, width in enumerate(widths, start=1):
        header.append(struct.pack(_LEVEL, width, len(remaining)))
        sections.append(_pack(remaining & (2**width - 1), width))
        if level < len(widths):
            has_next_chunk = remaining >= 2**width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            rank_directory = (np.cumsum(popcounts, dtype="<u4") - popcounts)[
                :: _RANK_BLOCK // 8
            ]
            sections += [bitmap.tobytes(), rank_directory.tobytes()]
            remaining = np.compress(has_next_chunk, remaining) >> width
    return b"".join(header + sections)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise total size, by dynamic programming over each level's starting bit."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    chunk_counts = [len(values)] + [
        np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)
    ]
    best = {max_bits: (0.0, [max_bits])}
    for start in reversed(range(max_bits)):
        best[start] = min(
            (
                chunk_counts[start]
                * (end - start + _CONTINUATION_BITS * (end < max_bits))
                + size,
                [start, *boundaries],
            )
            for end, (size, boundaries) in best.items()
        )
    return [end - start for start, end in pairwise(best[0][1])]


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class AddressableCodes:
    """Reader for an encoded sequence at offset `origin`. Fetches only the bytes it needs, via `read(size, offset)`."""

    def __init__(self, read: Callable[[int, int], bytes], origin: int = 0):
        header_size = struct.calcsize(_HEADER)
        level_size = struct.calcsize(_LEVEL)
        magic, num_levels = struct.unpack(_HEADER, read(header_size, origin))
        if magic != _MAGIC:
            raise ValueError("Not a sequence of directly addressable codes")
        self._read, self._levels = read, []
        offset = origin + header_size + num_levels * level_size
        for width, size in struct.iter_unpack(
            _LEVEL, read(num_levels * level_size, origin + header_size)
        ):
            section_sizes = [
                _ceil_div(size, 8) * width,
                _ceil_div(size, 8),
                4 * _ceil_div(size, _RANK_BLOCK),
            ]
            *section_offsets, offset = accumulate(section_sizes, initial=offset)
            self._levels.append(_Level(width, size, *section_offsets))

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, position: int) -> int:
        return int(self.range(position, position + 1)[0])

    def range(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`. Costs one rank query per level, plus reading the values' chunks."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"Positions {start} to {stop} of {len(self)}")
        return self._from_level(0, start, stop) if start < stop else np.zeros(0, "<u4")

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        first_group = start // 8
        num_groups = _ceil_div(stop, 8) - start // 8
        selection = slice(start - 8 * first_group, stop - 8 * first_group)
        values = _unpack(
            self._read(
                num_groups * level.width, level.chunks_at + first_group * level.width
            ),
            level.width,
        )[selection]
        if depth + 1 < len(self._levels):
            bitmap = np.frombuffer(
                self._read(num_groups, level.bitmap_at + first_group), np.uint8
            )
            continued_indices = np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little")[selection].view(bool)
            )
            if len(continued_indices):
                next_start = self._rank(level, start)
                values[continued_indices] |= (
                    self._from_level(
                        depth + 1, next_start, next_start + len(continued_indices)
                    )
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _RANK_BLOCK)
        block_rank = int.from_bytes(
            self._read(4, level.directory_at + 4 * block), "little"
        )
        bits = int.from_bytes(
            self._read(
                _ceil_div(bit_offset, 8), level.bitmap_at + block * _RANK_BLOCK // 8
            ),
            "little",
        )
        return block_rank + (bits % 2**bit_offset).bit_count()


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _iter_lanes(buffer: np.ndarray, num_groups: int, width: int):
    """Yield the index, strided 64-bit word view and bit shift of each of the eight lanes in a `width`-byte group."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        yield lane, np.ndarray(
            num_groups, "<u8", buffer, byte_offset, buffer.strides[:1]
        ), shift


def _pack(chunks: np.ndarray, width: int) -> bytes:
    num_groups = _ceil_div(len(chunks), 8)
    grouped_chunks = np.pad(chunks, (0, 8 * num_groups - len(chunks))).reshape(
        num_groups, 8
    )
    buffer = np.zeros((num_groups + 1, width + 8), np.uint8)
    for lane, words, shift in _iter_lanes(buffer, num_groups, width):
        words |= grouped_chunks[:, lane].astype(np.uint64) << shift
    return buffer[:num_groups, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    num_groups = len(data) // width
    buffer = np.frombuffer(data + bytes(8 * width), np.uint8).reshape(-1, width)
    chunks = np.empty((num_groups, 8), "<u4")
    for lane, words, shift in _iter_lanes(buffer, num_groups, width):
        chunks[:, lane] = (words >> shift) & (2**width - 1)
    return chunks.ravel()
