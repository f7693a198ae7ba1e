"""Detect benchmark items in documents with size-partitioned MinHash containment search.

A short item and a long document have low Jaccard similarity even if one contains the other. Items
are therefore partitioned by size (Zhu et al. 2016), and for each partition the text is sketched in
windows no longer than its smallest items. If a document contains a fraction ``c`` of an item's
shingles, contiguous or not, each MinHash of the item equals that of some window with probability
at least ``c / 2``. A single collision yields a candidate, whose containment is then computed
exactly. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, size

from tabulark.functions.columns import column
from tabulark.llm.execution import (
    apply_to_text,
    select_id_and_text,
    broadcast_object,
    materialize,
)
from tabulark.llm.ragged import KeyIndex, Ragged, run_bounds
from tabulark.llm.words import fold, mix64, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-9
INDEX_BYTES = 16 << 20

_BYTES_PER_ITEM = 256
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)


class ItemIndex:
    """Benchmark items' shingle sets and MinHashes, indexed by size partition and permutation."""

    def __init__(
        self, items: list[tuple[int, str]], shingle_words: int, min_containment: float
    ):
        if not 0 < min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1.")
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        shingles = self._shingles(
            pa.array([text for _, text in items], pa.large_string())
        )
        non_empty_rows = np.flatnonzero(shingles.lengths)
        self.item_ids = np.array([item_id for item_id, _ in items], np.int64)[
            non_empty_rows
        ]
        self.sets = Ragged.of_rows(
            [np.unique(shingles[row]) for row in non_empty_rows], np.uint64
        )

        num_perm = math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log(1 - min_containment / 2)
        )
        self.multipliers = (
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        levels = np.log2(self.sets.lengths).astype(int)
        self.partitions = {
            level: np.flatnonzero(levels == level) for level in set(levels.tolist())
        }
        self.tables = []
        for multiplier in self.multipliers:
            permuted = self.sets.values.astype(np.uint32) * multiplier
            minhashes = np.minimum.reduceat(permuted, self.sets.starts)
            self.tables.append(
                {k: KeyIndex(minhashes[rows]) for k, rows in self.partitions.items()}
            )

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return ``(item_id, shared_shingles, item_shingles)`` for the items in each text."""
        shingles = self._shingles(texts)
        docs, items = self._candidates(shingles)
        results = [[] for _ in range(len(texts))]
        for start, end in pairwise(run_bounds(docs)):
            sets = self.sets.take(items[start:end])
            overlap = np.add.reduceat(
                np.isin(sets.values, shingles[docs[start]]), sets.starts
            )
            rows = np.column_stack(
                [self.item_ids[items[start:end]], overlap, sets.lengths]
            )
            is_contained = overlap / sets.lengths >= self.min_containment
            results[docs[start]] = list(map(tuple, rows[is_contained].tolist()))
        return results

    def _shingles(self, texts: pa.Array) -> Ragged:
        return shingle_hashes(word_hashes(fold(texts)), self.shingle_words)

    def _candidates(self, shingles: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) index pairs that share a MinHash, sorted by text.

        Windows of ``2 ** level`` shingles can cross text boundaries, so each minimum is attributed
        to the text that its shingle came from.
        """
        max_level = max(self.partitions, default=0)
        num_shingles = len(shingles.values)
        padded = np.pad(
            shingles.values.astype(np.uint32),
            (0, -num_shingles % (1 << max_level)),
            "edge",
        )
        pairs = [np.empty(0, np.int64)]
        for multiplier, tables in zip(self.multipliers, self.tables):
            minhashes = permuted = padded * multiplier
            for level in range(max_level + 1):
                minhashes = (
                    np.minimum(minhashes[::2], minhashes[1::2]) if level else minhashes
                )
                if level in tables:
                    windows, members = tables[level].find(minhashes)
                    offsets = permuted.reshape(-1, 1 << level)[windows].argmin(axis=1)
                    docs = shingles.owners_of((windows << level) + offsets)
                    pairs.append(
                        np.unique(
                            docs * len(self.sets) + self.partitions[level][members]
                        )
                    )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.sets), 1))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    ``containment`` is the fraction of the item's distinct shingles found in the document, ignoring
    case and punctuation. A true match is missed with probability about ``FALSE_NEGATIVE_RATE``. An
    item shorter than a shingle matches only a document of exactly those words. Texts that are null
    or have no words never match. Duplicate documents are reported separately and null document ids
    are preserved; items are deduplicated and those with a null id are ignored.

    One index is broadcast for every ``index_bytes`` of items, and each costs a scan of ``docs``.
    """
    match_dfs = [
        docs.select(column(id_col).alias("doc_id"), matches.alias("matches"))
        for matches in _build_match_columns(
            items, text_col, shingle_words, min_containment, index_bytes
        )
    ]
    exploded_df = reduce(DataFrame.union, match_dfs).select("doc_id", inline("matches"))
    return exploded_df.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags; keep the rest unchanged."""
    match_cols = _build_match_columns(
        items, text_col, shingle_words, min_containment, index_bytes
    )
    for i, matches in enumerate(match_cols):
        docs = (materialize("uncontaminated", docs) if i else docs).filter(
            size(matches) == 0
        )
    return docs


def _build_match_columns(
    items: DataFrame,
    text_col: str,
    shingle_words: int,
    min_containment: float,
    index_bytes: int,
) -> Iterator[Column]:
    """Yield a column of matches for each shard of the items. Always yields at least one."""

    def build_match_column(shard: list[tuple[int, str]]) -> Column:
        get_index = broadcast_object(
            items.sparkSession, ItemIndex(shard, shingle_words, min_containment)
        )
        return apply_to_text(
            lambda texts: get_index().matches(texts), _MATCHES_SCHEMA, text_col
        )

    shard, shard_bytes = [], 0
    for item_id, text in (
        select_id_and_text(items, "item_id", "text").distinct().toLocalIterator()
    ):
        item_bytes = len(text.encode()) + _BYTES_PER_ITEM
        if shard and shard_bytes + item_bytes > index_bytes:
            yield build_match_column(shard)
            shard, shard_bytes = [], 0
        shard.append((item_id, text))
        shard_bytes += item_bytes
    yield build_match_column(shard)
