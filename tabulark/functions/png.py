"""Executor-side PNG decoder, following the PNG specification (ISO/IEC 15948)."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tabulark.functions.pixels import nearest_source_indices

_BAND_BYTES = 16 << 20
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE_COLOUR_TYPE = 3
# Samples per pixel by colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Weights of the left, above and Paeth predictors by filter type, doubled to keep them integers.
_FILTER_WEIGHTS = np.array(
    [(0, 0, 0), (2, 0, 0), (0, 2, 0), (1, 1, 0), (0, 0, 2)], np.int16
)
# The first row, first column, row step and column step of each pass, by interlace method.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


class DecodedImage(NamedTuple):
    """An image's original dimensions and its 8-bit RGB pixels, which may be downsampled."""

    height: int
    width: int
    pixels: np.ndarray


def decode_png(content: bytes, side: int) -> DecodedImage:
    """Decode a PNG of any size, raising ``ValueError`` if it is corrupt.

    Axes longer than ``side`` are downsampled to ``side`` pixels by nearest-neighbour sampling.
    """
    try:
        return _decode(_read_chunks(content), side)
    except (LookupError, ArithmeticError, struct.error, zlib.error) as error:
        raise ValueError("damaged picture data") from error


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks = defaultdict(bytearray)
    start = len(_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(content[start : start + 4])
        if content[end : end + 4] != zlib.crc32(content[start + 4 : end]).to_bytes(4):
            raise ValueError("cut off or corrupted")
        chunks[content[start + 4 : start + 8]] += content[start + 8 : end]
        start = end + 4
    return chunks


def _decode(chunks: dict[bytes, bytearray], side: int) -> DecodedImage:
    width, height, bit_depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width * height:
        raise ValueError("no pixels")
    channels = _CHANNELS[colour_type]
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    rows, columns = (
        nearest_source_indices(size, min(size, side)) for size in (height, width)
    )
    samples = np.zeros((len(rows), len(columns), channels), dtype=np.uint8)
    for top, left, row_step, col_step in _INTERLACE_PASSES[interlace]:
        n_lines = len(range(top, height, row_step))
        n_pixels = len(range(left, width, col_step))
        line_bytes = 1 + math.ceil(n_pixels * channels * bit_depth / 8)
        band_rows = max(1, _BAND_BYTES // line_bytes)
        prev_line = 0
        xs = np.flatnonzero(columns % col_step == left)
        for start in range(0, n_lines if n_pixels else 0, band_rows):
            count = min(band_rows, n_lines - start)
            decompressed = decompressor.decompress(compressed, count * line_bytes)
            compressed = decompressor.unconsumed_tail
            scanlines = np.frombuffer(decompressed, np.uint8).reshape(count, line_bytes)
            packed = _unfilter(
                scanlines, prev_line, math.ceil(channels * bit_depth / 8)
            )
            prev_line = packed[-1]
            line_idx = rows // row_step - start
            ys = np.flatnonzero(
                (rows % row_step == top) & (line_idx >= 0) & (line_idx < count)
            )
            if len(ys):
                sampled_rows = _unpack(packed[line_idx[ys]], bit_depth)[
                    :, : n_pixels * channels
                ]
                sampled_rows = sampled_rows.reshape(len(ys), n_pixels, channels)
                samples[np.ix_(ys, xs)] = sampled_rows[:, columns[xs] // col_step]
    if colour_type == _PALETTE_COLOUR_TYPE:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[:, :, 0]
        ]
    elif channels < 3:
        samples = samples[:, :, [0, 0, 0]] * np.uint8(
            255 // (2 ** min(bit_depth, 8) - 1)
        )
    return DecodedImage(height, width, samples[:, :, :3])


def _unpack(packed: np.ndarray, bit_depth: int) -> np.ndarray:
    if bit_depth >= 8:
        return packed[:, :: bit_depth // 8]
    bits = np.unpackbits(packed, axis=1).reshape(len(packed), -1, bit_depth)
    return np.packbits(bits, axis=2)[:, :, 0] >> (8 - bit_depth)


def _unfilter(
    scanlines: np.ndarray, prev_line: np.ndarray | int, pixel_bytes: int
) -> np.ndarray:
    """Reverse each scanline's filter (None, Sub, Up, Average or Paeth)."""
    filter_types = scanlines[:, 0]
    rows = np.pad(scanlines[:, 1:], ((1, 0), (pixel_bytes, 0)))
    rows[0, pixel_bytes:] = prev_line
    if filter_types.max() > 2:
        return _unfilter_by_diagonals(rows, filter_types, pixel_bytes)[1:, pixel_bytes:]
    for filter_type, prev_row, row in zip(filter_types.tolist(), rows, rows[1:]):
        if filter_type == 1:
            row[:] = row.reshape(-1, pixel_bytes).cumsum(axis=0, dtype=np.uint8).ravel()
        elif filter_type == 2:
            row += prev_row
    return rows[1:, pixel_bytes:]


def _unfilter_by_diagonals(
    rows: np.ndarray, filter_types: np.ndarray, pixel_bytes: int
) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, since pixels depend only on those above and to the left."""
    pixels = rows.reshape(-1, pixel_bytes).astype(np.int16)
    height = len(filter_types)
    width = rows.shape[1] // pixel_bytes - 1
    weights = _FILTER_WEIGHTS[filter_types].T[:, :, None].repeat(pixel_bytes, axis=2)
    for diagonal in range(2, height + width + 1):
        first, last = max(1, diagonal - width), min(height, diagonal - 1)
        current, left, above, upper_left = (
            pixels[
                first * width
                + diagonal
                - offset : last * width
                + diagonal
                - offset
                + 1 : width
            ]
            for offset in (0, 1, width + 1, width + 2)
        )
        dx, dy = above - upper_left, left - upper_left
        dist_left = np.abs(dx)
        dist_above = np.abs(dy)
        dist_upper_left = np.abs(dx + dy)
        paeth = np.where(dist_above <= dist_upper_left, above, upper_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_above, dist_upper_left), left, paeth
        )
        left_weight, above_weight, paeth_weight = weights[:, first - 1 : last]
        current += (
            left_weight * left + above_weight * above + paeth_weight * paeth
        ) >> 1
        current &= 255
    return pixels.astype(np.uint8).reshape(rows.shape)
