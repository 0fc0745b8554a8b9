"""Ragged arrays: variable-length rows stored in one flat array, so NumPy operations vectorise over a whole batch."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def random_odd_multipliers(
    seed: int | Sequence[int], shape: int | tuple[int, ...]
) -> np.ndarray:
    """Generate deterministic odd 64-bit multipliers for multiply-shift hashing."""
    return np.random.default_rng(seed).integers(
        0, 2**64, shape, np.uint64
    ) | np.uint64(1)


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store an unsigned integer up to ``max_value``."""
    return max(1, (int(max_value).bit_length() + 7) // 8)


def pack_uints(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bytes of each integer into a matrix row, in little-endian order."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width]


def unpack(packed: np.ndarray) -> np.ndarray:
    """Decode integers packed by :func:`pack_uints`."""
    padded = np.zeros((len(packed), 8), np.uint8)
    padded[:, : packed.shape[1]] = packed
    return padded.view("<i8").ravel()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables of about ``rows`` rows, without splitting a key across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows:
            table = pa.Table.from_batches(buffered)
            last_group_start = find_runs(*[table[key].to_numpy() for key in keys])[0][
                -1
            ]
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffered = table.slice(last_group_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, rows: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Reinterpret the bytes of an Arrow string or binary array as ``dtype`` values. Nulls become empty rows."""
        rows = rows.cast(pa.large_binary())
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        rows = rows.fill_null(b"") if rows.null_count else rows
        _, offsets, data_buffer = rows.buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
            if len(rows)
            else lengths_to_offsets([])
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: type = np.uint8) -> "Ragged":
        return cls.from_arrow(pa.array(rows, pa.large_binary()), dtype)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, rows: np.ndarray) -> "Ragged":
        return Ragged.from_arrow(self.to_binary().take(rows), self.values.dtype)

    def merge(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate groups of consecutive rows. ``group_offsets`` gives the group boundaries as row indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_arrow(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
