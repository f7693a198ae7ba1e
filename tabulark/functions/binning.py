"""Binning for numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, when

from tabulark.functions.coding import first_matching_case
from tabulark.functions.columns import ColumnOrName, column
from tabulark.functions.numeric import clip


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Return interval labels for ascending bin edges, such as ``(10,20]`` or ``(100,inf)``."""
    return [
        f"({lo},inf)" if hi == math.inf else f"({lo},{hi}]"
        for lo, hi in pairwise(edges)
    ]


def band(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the label of the right-closed bin containing the value, or null if out of range."""
    value = column(value)
    conditions = [(value > lo) & (value <= hi) for lo, hi in pairwise(edges)]
    return first_matching_case(dict(zip(bin_labels(edges), conditions)))


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width bins covering ``low`` to ``high``, including both endpoints.

    ``closed`` selects the inclusive side of each bin. Values within ``tolerance`` of an edge are
    treated as equal to it, so floating-point error does not put computed means in the wrong bin.
    """

    low: float
    high: float
    count: int
    closed: Literal["left", "right"] = "left"
    tolerance: float = 0.0

    def index(self, value: ColumnOrName) -> Column:
        """Return the zero-based bin index. A zero-width range has only bin 0."""
        offset = column(value).cast("double") - self.low
        width = self.high - self.low
        if width == 0:
            return when(offset.isNotNull(), 0)
        if self.closed == "left":
            bin_index = floor((offset + self.tolerance) * self.count / width)
        else:
            bin_index = ceil((offset - self.tolerance) * self.count / width) - 1
        return clip(bin_index, 0, self.count - 1).cast("int")

    def intervals(self) -> list[tuple[int, float, float]]:
        """Return each bin's index and edges. An open first edge is lowered by 0.1% of the range."""
        width = self.high - self.low
        if width == 0:
            return [(0, self.low, self.high)]
        edges = [self.low + width * step / self.count for step in range(self.count)] + [
            self.high
        ]
        if self.closed == "right":
            edges[0] -= width / 1000
        return [
            (bin_index, lo, hi) for bin_index, (lo, hi) in enumerate(pairwise(edges))
        ]
