"""Cross-document substring deduplication using fixed-size blocks as anchors.

Documents are split into blocks of half a window, so every window contains a complete block. The
blocks of all documents are indexed and probed with a block-sized sliding window. Each hit is
extended to the surrounding full windows on both sides of the match. Windows that also occur in an
earlier document are merged into maximal duplicate spans. Hits are never compared pairwise: a
passage is checked only against the earliest document containing it, however often it occurs.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, crc32, octet_length, struct, when

from tabulark.functions.columns import column, columns
from tabulark.llm.exchange import DETAIL, DOC, KEY, Exchange
from tabulark.llm.execution import (
    apply_to_text,
    select_id_and_text,
    materialize,
    text_or_empty,
    unique_column_name,
)
from tabulark.llm.ragged import KeyIndex, Ragged, merge_spans, concat_ranges, run_bounds
from tabulark.llm.words import HASH_BASES, span_hashes, to_utf8_bytes, word_hashes

WINDOW_WORDS = 50

_BUCKET_BYTES = 5 << 20
_HOT_KEY_THRESHOLD = 8
_RESULT_SCHEMA = """
    struct<n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>,
    text: string>"""


def find_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    exchange: Exchange | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word spans and remaining ``text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization,
    using window hashes of at least 96 bits. The remaining text keeps its original spacing. Null
    text is treated as empty. Rows that share an id are not deduplicated against each other, and
    rows with a null id are excluded.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    deduplicated = _with_dedup_result(texts, "doc_id", "text", "cut", window, exchange)
    return deduplicated.select("doc_id", "cut.*")


def drop_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return ``docs`` with the duplicate passages found by :func:`find_repeats` removed.

    Rows are dropped if all their words are removed or their id is null. Texts with no duplicate
    passages are unchanged, including null and empty ones.
    """
    result_col = unique_column_name(docs, "cut")
    result = column(result_col)
    is_unchanged = result["n_removed"] == 0
    return (
        _with_dedup_result(
            docs.filter(column(id_col).isNotNull()),
            id_col,
            text_col,
            result_col,
            window,
            None,
        )
        .filter(is_unchanged | (result["n_removed"] < result["n_words"]))
        .withColumn(
            text_col, when(is_unchanged, column(text_col)).otherwise(result["text"])
        )
        .select(*columns(docs.columns))
    )


def _with_dedup_result(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    result_col: str,
    window: int,
    exchange: Exchange | None,
) -> DataFrame:
    repeated = _find_repeated_windows(
        select_id_and_text(docs, id_col, text_col), window, exchange
    )
    matches = column(result_col)
    checksum = crc32(text_or_empty(text_col).cast("binary"))
    join_condition = (column(id_col) == matches["doc_id"]) & (
        checksum == matches["version"]
    )
    joined = docs.join(
        repeated.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return joined.withColumn(
        result_col, _remove_windows(text_col, matches["positions"], window)
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, exchange: Exchange | None
) -> DataFrame:
    """Find the starts of windows seen in an earlier document. ``version`` is the text's CRC32."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    block_size = (window + 1) // 2
    exchange = exchange or _build_exchange(texts)

    def build_probes(batch: pa.RecordBatch) -> np.ndarray:
        """Return one entry per block-sized sliding window; DETAIL flags the indexed blocks."""
        words = word_hashes(to_utf8_bytes(batch["text"]))
        counts = np.where(words.lengths >= window, words.lengths - block_size + 1, 0)
        starts = Ragged.of_lengths(concat_ranges(words.starts, counts), counts)
        keys = exchange.keys(
            span_hashes(words.values, starts.values, starts.values + block_size)
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        positions = starts.positions()
        return np.stack(
            [
                doc_ids,
                np.zeros_like(doc_ids),
                positions,
                keys,
                positions % block_size == 0,
            ]
        )

    def extend_hits(batch: pa.RecordBatch) -> np.ndarray:
        """Return one entry per window whose first block could be a hit; DETAIL is a second hash."""
        utf8_texts = to_utf8_bytes(batch["text"])
        hits = Ragged.of_lists(batch["positions"])
        words = word_hashes(utf8_texts)
        row_indices = hits.owners()
        lower = np.maximum(hits.values - block_size + 1, 0) + words.starts[row_indices]
        upper = (
            np.minimum(hits.values, words.lengths[row_indices] - window)
            + words.starts[row_indices]
            + 1
        )
        lower, upper = merge_spans(lower[lower < upper], upper[lower < upper])
        starts = concat_ranges(lower, upper - lower)
        row_indices = words.owners_of(starts)
        key_hashes, check_hashes = (
            span_hashes(words.values, starts, starts + window, base)
            for base in HASH_BASES
        )
        checksums = np.array([zlib.crc32(text) for text in utf8_texts])[row_indices]
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        positions = starts - words.starts[row_indices]
        return np.stack(
            [
                doc_ids,
                checksums,
                positions,
                exchange.keys(key_hashes),
                check_hashes.view(np.int64),
            ]
        )

    hits = materialize(
        "anchors",
        exchange.choose(texts, build_probes, _prefilter_hot_keys, _find_anchor_hits),
    )
    candidates = texts.join(hits, "doc_id")
    repeated = exchange.choose(
        candidates,
        extend_hits,
        _split_duplicate_windows,
        lambda e: _split_duplicate_windows(e)[0],
    )
    return materialize("repeated_windows", repeated)


def _find_anchor_hits(entries: np.ndarray) -> np.ndarray:
    """Return the probes that match a block in an earlier document, plus the matched blocks."""
    is_block = entries[DETAIL] == 1
    keys, key_indices = np.unique(entries[KEY], return_inverse=True)
    min_block_doc_id = np.full(len(keys), np.iinfo(np.int64).max)
    max_probe_doc_id = np.full(len(keys), np.iinfo(np.int64).min)
    np.minimum.at(min_block_doc_id, key_indices[is_block], entries[DOC, is_block])
    np.maximum.at(max_probe_doc_id, key_indices, entries[DOC])
    is_matched_block = is_block & (entries[DOC] < max_probe_doc_id[key_indices])
    return entries[:, is_matched_block | (entries[DOC] > min_block_doc_id[key_indices])]


def _prefilter_hot_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Treat all entries of a hot key as hits, and forward only its first block and last probe.

    Those two determine the result for the key's other entries. False positives are removed when
    hits are extended to full windows.
    """
    sorted_keys = np.sort(entries[KEY])
    hot_keys = np.unique(
        sorted_keys[_HOT_KEY_THRESHOLD:][
            sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
        ]
    )
    is_hot = np.zeros(entries.shape[1], bool)
    is_hot[KeyIndex(hot_keys).find(entries[KEY])[0]] = True
    hot_entries = entries[:, is_hot]
    by_key = hot_entries[:, np.lexsort(hot_entries[[DOC, KEY]])]
    blocks = by_key[:, by_key[DETAIL] == 1]
    first_blocks = blocks[:, run_bounds(blocks[KEY])[:-1]]
    last_probes = by_key[:, run_bounds(by_key[KEY])[1:] - 1]
    return hot_entries, np.hstack(
        [entries.compress(~is_hot, axis=1), first_blocks, last_probes]
    )


def _split_duplicate_windows(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into duplicates of an earlier document within ``entries``, and the rest."""
    order = np.lexsort(entries[[DETAIL, KEY]])
    doc_ids = Ragged(
        entries[DOC, order], run_bounds(entries[KEY, order], entries[DETAIL, order])
    )
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids.values, doc_ids.starts), doc_ids.lengths
    )
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids.values > min_doc_ids
    return entries[:, is_duplicate], entries[:, ~is_duplicate]


def _build_exchange(texts: DataFrame) -> Exchange:
    """Build an exchange with a bucket per few megabytes of text, and enough to occupy all tasks."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Exchange.with_buckets(
        max(2 * n_partitions, math.ceil(total_bytes / _BUCKET_BYTES))
    )


def _remove_windows(text_col: str, window_starts: Column, window: int) -> Column:
    def remove_from_text(text: bytes, starts: np.ndarray) -> tuple:
        if not len(starts):
            return len(text.split()), 0, [], text
        span_starts, span_ends = merge_spans(starts, starts + window)
        offsets = np.array(
            [word.start() for word in re.finditer(rb"\S+", text)] + [len(text)]
        )
        remaining = b"".join(
            text[a:b]
            for a, b in zip(
                [0, *offsets[span_ends]], [*offsets[span_starts], len(text)]
            )
        )
        remaining = (
            remaining.rstrip() if offsets[span_ends[-1]] == len(text) else remaining
        )
        return (
            len(offsets) - 1,
            (span_ends - span_starts).sum(),
            list(zip(span_starts.tolist(), span_ends.tolist())),
            remaining,
        )

    def remove_from_batch(texts: pa.Array, starts: pa.Array) -> list[tuple]:
        starts_by_row = Ragged.of_lists(starts)
        return [
            remove_from_text(text, starts_by_row[row])
            for row, text in enumerate(to_utf8_bytes(texts))
        ]

    empty_array = array().cast("array<int>")
    return apply_to_text(
        remove_from_batch,
        _RESULT_SCHEMA,
        text_col,
        coalesce(window_starts, empty_array),
    )
