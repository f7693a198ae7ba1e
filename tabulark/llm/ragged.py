"""Ragged arrays: variable-length sequences stored in one flat array for vectorized processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count, in order."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, given in ascending order. Ends are exclusive."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Ragged:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: list[np.ndarray], dtype: type) -> Ragged:
        """Build a ragged array by concatenating one array per row."""
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]), list(map(len, rows))
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row in ``values``."""
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given indices into ``values``."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)

    def take(self, rows: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.starts[rows], lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class KeyIndex:
    """An inverted index over uniformly hashed integer keys, tuned for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        self._mask = (1 << max(15, len(keys).bit_length() + 4)) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all matching pairs."""
        candidates = np.flatnonzero(
            self._occupied[(probes & self._mask).astype(np.intp)]
        )
        starts = np.searchsorted(self._keys, probes[candidates])
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )
