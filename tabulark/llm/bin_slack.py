"""Minimum bin slack packing (Gupta and Ho 1999) over a histogram of chunk lengths.

Runtime depends on the capacity rather than the number of chunks: each packing pattern is
computed once and reused for as many windows as the remaining chunks allow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class PackingPattern:
    """Chunk counts by length for one window, and the number of windows that use this pattern."""

    counts: Mapping[int, int]
    windows: int

    @property
    def fill(self) -> int:
        """Number of tokens per window, excluding padding."""
        return sum(length * count for length, count in self.counts.items())


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns covering all chunks, seeding each with the longest remaining chunk."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        counts = find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        counts[longest] += 1
        n_windows = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= n_windows * count
            if not remaining[length]:
                del remaining[length]
        patterns.append(
            PackingPattern(dict(sorted(counts.items(), reverse=True)), n_windows)
        )
    return patterns


def lay_out_windows(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> list[tuple[PackingPattern, int]]:
    """Return the patterns in layout order, each paired with its allocated window size.

    A window is underfilled if its padding fraction exceeds ``max_padding``. Underfilled windows are
    placed last without padding, unless compacting them would save less than one full sequence.
    """
    min_fill = (1 - max_padding) * capacity
    underfilled = [pattern for pattern in patterns if pattern.fill < min_fill]
    if (
        sum((capacity - pattern.fill) * pattern.windows for pattern in underfilled)
        < capacity
    ):
        return [(pattern, capacity) for pattern in patterns]
    padded = [(pattern, capacity) for pattern in patterns if pattern.fill >= min_fill]
    return padded + [(pattern, pattern.fill) for pattern in underfilled]


def find_best_fill(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths from ``histogram`` with the largest sum within ``capacity``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``sums`` is set if ``s`` is reachable.
    Copies of each length are added in batches of 1, 2, 4 and so on. Earlier ``histogram`` entries
    are preferred, so listing long chunks first reserves short ones for gaps nothing else can fill.
    """
    sums, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, available in histogram.items():
        if sums >> capacity:
            break
        remaining = min(available, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, sums))
            sums = (sums | sums << batch_size * length) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size

    target, counts = sums.bit_length() - 1, Counter()
    for length, batch_size, prev_sums in reversed(steps):
        if not prev_sums >> target & 1:
            counts[length] += batch_size
            target -= batch_size * length
    return counts
