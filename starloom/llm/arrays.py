"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def frugal(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Release unused Arrow memory when `task` ends. Spark reuses workers, which would otherwise retain peak memory."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from task(*args, **kwargs)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most `max_size`. An oversized item gets its own range."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_uint32_lists(lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each list into a binary value of little-endian unsigned 32-bit integers."""
    offsets = pa.array(
        4 * lengths_to_offsets(lists.value_lengths().to_numpy()), pa.int32()
    )
    values = lists.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def concatenate_entries(entries: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list in `indices`, concatenate the entries at those indices."""
    gathered = entries.take(indices.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(indices.value_lengths().to_numpy())),
        gathered.values,
    )


def split_texts(
    texts: pa.Array, is_split_point: Callable[[bytes], np.ndarray]
) -> pa.ListArray:
    """Split each text into a list of segments.

    `is_split_point` takes the concatenated bytes and returns, for each byte after the first, whether it starts a segment.
    """
    data = b"".join(to_utf8_bytes(texts))
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_split_point(data)
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), pa.py_buffer(data)
    )
    return list_array(segments, np.diff(np.searchsorted(segment_offsets, text_offsets)))


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of the distinct values in `lists`, and each list as indices into that dictionary."""
    encoded = lists.flatten().dictionary_encode()
    return encoded.dictionary, list_array(
        encoded.indices, lists.value_lengths().to_numpy()
    )


def merge_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Merge the results for the two sides of an array split by `mask`, restoring the original order."""
    return pa.concat_arrays([where_false, where_true]).take(
        np.argsort(np.argsort(mask, kind="stable"), kind="stable")
    )


class Lexicon:
    """Assigns indices to a task's words in first-seen order, using a tenth of the memory of a `dict`."""

    def __init__(self):
        self.words = pa.chunked_array([], pa.binary())

    def number(self, distinct_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Add any unseen words. Return the index of each of `distinct_words`, and the newly added words."""
        distinct_words = distinct_words.cast(pa.binary())
        input_positions = pc.index_in(self.words, distinct_words)
        known_indices = np.flatnonzero(input_positions.is_valid().to_numpy())
        word_indices = np.full(len(distinct_words), -1, np.int32)
        word_indices[input_positions.drop_null().to_numpy()] = known_indices
        is_new = word_indices < 0
        new_words = distinct_words.filter(is_new)
        word_indices[is_new] = len(self.words) + np.arange(len(new_words))
        self.words = pa.chunked_array([*self.words.chunks, new_words])
        return word_indices, new_words


class TokenIdLists:
    """An append-only table of token id lists. It grows in place, so it never needs memory for a second copy."""

    def __init__(self):
        self._offsets = array("i", [0])
        self._ids = array("i")

    @property
    def nbytes(self) -> int:
        return 4 * (len(self._offsets) + len(self._ids))

    def extend(self, lists: pa.ListArray) -> None:
        end_offsets = (
            len(self._ids) + lengths_to_offsets(lists.value_lengths().to_numpy())[1:]
        )
        self._offsets.frombytes(end_offsets.astype(np.int32).tobytes())
        self._ids.frombytes(lists.flatten().to_numpy().tobytes())

    def concatenate(self, indices: pa.ListArray) -> pa.ListArray:
        """For each list in `indices`, concatenate the token id lists at those indices."""
        offsets, ids = (
            np.frombuffer(buffer, np.int32) for buffer in (self._offsets, self._ids)
        )
        return concatenate_entries(pa.ListArray.from_arrays(offsets, ids), indices)
