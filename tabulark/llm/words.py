"""Vectorized word tokenization and rolling hashes for Arrow batches of text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabulark.llm.ragged import Ragged, concat_ranges

# Two odd multipliers with well-distributed bits; each defines a separate rolling hash family.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_NON_ALNUM_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes. Note that ``split`` and ``lower`` on bytes are ASCII-only."""
    return texts.cast(pa.large_binary()).to_pylist()


def fold(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and replace everything except letters, marks and digits with spaces.

    Code point positions are preserved, so offsets into the result also apply to the original.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return [text.translate(_NON_ALNUM_TO_SPACE) for text in to_utf8_bytes(normalized)]


def word_offsets(normalized_text: bytes) -> list[tuple[int, int]]:
    """Return each word's (start, end) code point offsets in a text normalized by :func:`fold`."""
    return [word.span() for word in re.finditer("[^ ]+", normalized_text.decode())]


def word_hashes(texts: list[bytes]) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash per word."""
    rows = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    return Ragged.of_rows(rows, np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer that spreads entropy evenly across low and high bits."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_BASES[1])
    return values ^ (values >> 29)


def span_hashes(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the polynomial hash of each ``words[start:end]`` span in O(1) using prefix sums."""
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(words), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingle_hashes(words: Ragged, shingle_size: int) -> Ragged:
    """Hash every shingle of ``shingle_size`` consecutive words.

    A shorter text yields a single shingle, and an empty text yields none.
    """
    sizes = np.minimum(words.lengths, shingle_size)
    counts = np.where(sizes > 0, words.lengths - sizes + 1, 0)
    starts = concat_ranges(words.starts, counts)
    hashes = span_hashes(words.values, starts, starts + np.repeat(sizes, counts))
    return Ragged.of_lengths(hashes, counts)
