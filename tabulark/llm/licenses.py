"""Detect license notices in documents and report their coverage and span.

Templates and documents are reduced to winnowed fingerprints (Schleimer et al. 2003). An inverted
index of template fingerprints yields candidate matches and their alignment diagonals. Each one is
verified by word-level local alignment (Smith and Waterman 1981) in a band around its diagonal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tabulark.functions.columns import column
from tabulark.llm.execution import apply_to_text, broadcast_object
from tabulark.llm.license_templates import TEMPLATES, Template
from tabulark.llm.ragged import KeyIndex, Ragged, run_bounds
from tabulark.llm.words import fold, shingle_hashes, word_hashes, word_offsets

GRAM_WORDS = 3
WINNOW_WINDOW = 4
BAND_WORDS = 16
MIN_COVERAGE = 0.75
MAX_TEMPLATE_BYTES = 32 << 20

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MIN_FINGERPRINT_RATIO = 0.1
_NOTICES_SCHEMA = """
    array<struct<license: string, template: int, score: int, matched_words: int, coverage: double,
    start: long, end: long>>"""


class Notice(NamedTuple):
    """A template match. ``coverage`` is the fraction of the template's words that matched."""

    license: str
    template: int
    score: int
    matched_words: int
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and the :class:`Notice` fields per notice, in one scan with no shuffle.

    Case and punctuation are ignored; ``start`` and ``end`` are zero-based code point offsets.
    Overlaps are resolved by highest score, then highest coverage, then earliest template. Null or
    empty texts and texts without a notice produce no rows. Input rows are not deduplicated and null
    ids are preserved. The templates are broadcast, so they are limited to ``MAX_TEMPLATE_BYTES``.
    """
    index = broadcast_object(docs.sparkSession, TemplateIndex(templates, min_coverage))
    notices = apply_to_text(
        lambda texts: index().scan(texts), _NOTICES_SCHEMA, text_col
    )
    scanned = docs.select(column(id_col).alias("doc_id"), notices.alias("notices"))
    return scanned.select("doc_id", inline("notices"))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window, including ties."""
    n_windows = max(0, len(hashes) - window + 1)
    shifted = [hashes[shift : shift + n_windows] for shift in range(window)]
    minima = np.minimum.reduce(shifted)
    is_selected = np.zeros(len(hashes), bool)
    for shift, values in enumerate(shifted):
        is_selected[shift : shift + n_windows] |= values == minima
    return np.flatnonzero(is_selected)


def align(
    template: Sequence[int], text: Sequence[int], diagonals: range
) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and matched word index pairs of the best banded local alignment.

    Template word ``i`` can align with text word ``j`` only if ``j - i`` is in ``diagonals``.
    """
    empty_cell = (0, None)
    best, prev_row = empty_cell, {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonals.start), min(len(text), i + diagonals.stop)):
            score, path = prev_row.get(j - 1, empty_cell)
            is_match = word == text[j]
            cell = (
                (score + _MATCH, (i, j, path))
                if is_match
                else (score + _MISMATCH, path)
            )
            for score, path in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + _GAP > cell[0]:
                    cell = (score + _GAP, path)
            if cell[0] > 0:
                row[j] = cell
                best = cell if cell[0] > best[0] else best
        prev_row = row
    pairs, path = [], best[1]
    while path:
        pairs.append(path[:2])
        path = path[2]
    return best[0], pairs[::-1]


class TemplateIndex:
    """Template word hashes and an inverted index from fingerprints to template positions."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float = MIN_COVERAGE
    ):
        if (
            sum(len(template.text.encode()) for template in templates)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                "Too many templates for one index; scan with a part at a time."
            )
        self.licenses = [t.license for t in templates]
        self.min_coverage = min_coverage
        self.words = _normalized_word_hashes([template.text for template in templates])
        if (self.words.lengths < GRAM_WORDS).any():
            raise ValueError(f"A template needs at least {GRAM_WORDS} words.")
        required = _normalized_word_hashes(
            [" ".join(re.findall(r"\{([^}]*)\}", t.text)) for t in templates]
        )
        self.required = [set(required[row].tolist()) for row in range(len(required))]

        # Cap the window at each template's n-gram count, for both indexing and lookup.
        ngrams = shingle_hashes(self.words, GRAM_WORDS)
        windows = np.minimum(ngrams.lengths, WINNOW_WINDOW)
        selected = [winnow(ngrams[row], window) for row, window in enumerate(windows)]
        offsets = Ragged.of_rows(selected, np.int64)
        template_ids = offsets.owners()
        self.fingerprints = offsets.lengths
        self.postings = {}
        for window in set(windows.tolist()):
            rows, positions = (
                arr[windows[template_ids] == window]
                for arr in (template_ids, offsets.values)
            )
            key_index = KeyIndex(ngrams.values[ngrams.starts[rows] + positions])
            self.postings[window] = (key_index, rows, positions)

    def scan(self, texts: pa.Array) -> list[list[Notice]]:
        """Return the notices in each text, ordered by start offset."""
        normalized = fold(texts)
        words = word_hashes(normalized)
        matches = [[] for _ in normalized]
        for doc_idx, template_id, diagonal in self._candidates(words):
            if notice := self._aligned(template_id, words[doc_idx], diagonal):
                matches[doc_idx].append(notice)
        return [
            notices and _select_non_overlapping(notices, text)
            for notices, text in zip(matches, normalized)
        ]

    def _band(self, template_id: int) -> int:
        """Return the alignment band's half-width, capped to avoid matching an adjacent notice."""
        return min(BAND_WORDS, (len(self.words[template_id]) - 1) // 2)

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, template id, diagonal) for bands with enough fingerprint hits."""
        ngrams = shingle_hashes(words, GRAM_WORDS)
        hits = [np.empty((3, 0), np.int64)]
        for window, (key_index, template_ids, positions) in self.postings.items():
            selected = winnow(ngrams.values, window)
            probes, entries = key_index.find(ngrams.values[selected])
            doc_indices = ngrams.owners_of(selected[probes])
            diagonals = (
                selected[probes] - ngrams.starts[doc_indices] - positions[entries]
            )
            hits.append(np.stack([diagonals, template_ids[entries], doc_indices]))
        hits = np.hstack(hits)
        diagonals, template_ids, doc_indices = hits[:, np.lexsort(hits)]
        for start, end in pairwise(run_bounds(doc_indices, template_ids).tolist()):
            template_id = int(template_ids[start])
            run_diagonals = diagonals[start:end]
            band, lo = self._band(template_id), 0
            while lo < len(run_diagonals):
                hi = int(run_diagonals.searchsorted(run_diagonals[lo] + band, "right"))
                if hi - lo >= _MIN_FINGERPRINT_RATIO * self.fingerprints[template_id]:
                    yield int(doc_indices[start]), template_id, int(
                        run_diagonals[lo] + run_diagonals[hi - 1]
                    ) // 2
                lo = hi

    def _aligned(
        self, template_id: int, words: np.ndarray, diagonal: int
    ) -> Notice | None:
        """Return a notice with word offsets if it meets ``min_coverage`` with all required words."""
        template_words = self.words[template_id].tolist()
        band = self._band(template_id)
        start = max(0, diagonal - band)
        candidate_words = words[
            start : max(0, diagonal + len(template_words) + band)
        ].tolist()
        if not self.required[template_id].issubset(candidate_words):
            return None
        centre = diagonal - start
        score, pairs = align(
            template_words, candidate_words, range(centre - band, centre + band + 1)
        )
        coverage = len(pairs) / len(template_words)
        has_required = self.required[template_id].issubset(
            template_words[i] for i, _ in pairs
        )
        if not pairs or coverage < self.min_coverage or not has_required:
            return None
        span = start + pairs[0][1], start + pairs[-1][1] + 1
        return Notice(
            self.licenses[template_id], template_id, score, len(pairs), coverage, *span
        )


def _normalized_word_hashes(texts: list[str]) -> Ragged:
    return word_hashes(fold(pa.array(texts, pa.string())))


def _select_non_overlapping(
    notices: list[Notice], normalized_text: bytes
) -> list[Notice]:
    """Select the best non-overlapping notices and convert word offsets to code point offsets."""
    offsets = word_offsets(normalized_text)
    selected = []
    is_covered = np.zeros(len(offsets), bool)
    for notice in sorted(
        notices, key=lambda n: (-n.score, -n.coverage, n.template, n.start)
    ):
        if not is_covered[notice.start : notice.end].any():
            is_covered[notice.start : notice.end] = True
            start = offsets[notice.start][0]
            end = offsets[notice.end - 1][1]
            selected.append(notice._replace(start=start, end=end))
    return sorted(selected, key=lambda notice: notice.start)
