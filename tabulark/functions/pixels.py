"""Executor-side image operations on ``uint8`` arrays of shape ``(height, width, channels)``."""

from __future__ import annotations

import math
from itertools import chain

import numpy as np

FULL_SCALE = 255

_POOL_QUANTILES = (0.005, 0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98, 0.995)
POOLED_VALUES = 6 * len(_POOL_QUANTILES)
# Pixels rotated per batch, small enough for intermediate arrays to stay in the CPU cache.
_BAND_PIXELS = 16_384


def nearest_source_indices(size: int, side: int) -> np.ndarray:
    """Return centre-aligned source indices for resizing an axis from ``size`` to ``side`` pixels."""
    return (2 * np.arange(side) + 1) * size // (2 * side)


def resize_nearest(image: np.ndarray, side: int, mirrored: bool = False) -> np.ndarray:
    """Resize to a square with nearest-neighbour sampling, optionally flipping horizontally."""
    rows, columns = (nearest_source_indices(size, side) for size in image.shape[:2])
    return image.take(columns[::-1] if mirrored else columns, axis=1).take(rows, axis=0)


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre with bilinear interpolation and edge padding.

    Each pixel is packed into one integer, and interpolation can be skipped where all four source
    pixels are equal.
    """
    height, width = image.shape[:2]
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    y_offsets = np.arange(height, dtype=np.float32)[:, None] - (height - 1) / 2
    x_offsets = np.arange(width, dtype=np.float32) - (width - 1) / 2
    padded = np.pad(
        _pack_pixels(image).reshape(height, width), (0, 1), mode="edge"
    ).ravel()
    view_size = len(padded) - width - 2
    top_left, *others = sources = [
        padded[i : i + view_size] for i in (0, 1, width + 1, width + 2)
    ]
    needs_blend = (
        (top_left != others[0]) | (top_left != others[1]) | (top_left != others[2])
    )

    rotated = np.empty((height, width, 3), dtype=np.uint8)
    band_rows = max(1, _BAND_PIXELS // width)
    for start in range(0, height, band_rows):
        band_y_offsets = y_offsets[start : start + band_rows]
        y = (
            (sin * x_offsets + (cos * band_y_offsets + (height - 1) / 2))
            .clip(0, height - 1)
            .ravel()
        )
        x = (
            (cos * x_offsets + (-sin * band_y_offsets + (width - 1) / 2))
            .clip(0, width - 1)
            .ravel()
        )
        src_idx = (y.astype(np.int32) * (width + 1) + x.astype(np.int32)).astype(
            np.intp
        )
        pixels = top_left.take(src_idx)
        blend_idx = np.flatnonzero(needs_blend.take(src_idx))
        if 2 * len(blend_idx) > len(src_idx):
            blend_idx = slice(None)
        src_idx = src_idx[blend_idx]
        pixels[blend_idx] = _blend(
            [src.take(src_idx) for src in sources], y[blend_idx], x[blend_idx]
        )
        for channel, values in enumerate(_unpack_channels(pixels)):
            rotated[start : start + band_rows, :, channel] = values.reshape(-1, width)
    return rotated


def channel_means(image: np.ndarray) -> list[float]:
    """Return the mean of each channel, normalized to ``[0, 1]``."""
    totals = image.sum(axis=0, dtype=np.int64).sum(axis=0)
    return (totals / (FULL_SCALE * image.shape[0] * image.shape[1])).tolist()


def colour_quantiles(image: np.ndarray) -> np.ndarray:
    """Return quantiles of the channels and their pairwise differences, divided by ``FULL_SCALE``.

    These features describe the colour distribution independently of position in the image.
    """
    pixels = _pack_pixels(image)
    ranks = (np.array(_POOL_QUANTILES) * len(pixels)).astype(int)
    # Use run-length encoding when most pixels equal their neighbour.
    is_run_end, weights = np.append(pixels[1:] != pixels[:-1], True), None
    if 2 * np.count_nonzero(is_run_end) < len(pixels):
        run_ends = np.flatnonzero(is_run_end)
        pixels, weights = pixels.take(run_ends), np.diff(run_ends, prepend=-1.0)
    channels = _unpack_channels(pixels).astype(np.int16)
    differences = (channels[i] - channels[i - 1] for i in range(3))
    planes = (plane + FULL_SCALE for plane in chain(channels, differences))
    levels = [
        np.bincount(plane, weights).cumsum().searchsorted(ranks, "right")
        for plane in planes
    ]
    return (np.concatenate(levels) - FULL_SCALE) / FULL_SCALE


def _pack_pixels(image: np.ndarray) -> np.ndarray:
    """Pack each pixel's channels into the three low bytes of a ``uint32``."""
    buffer = image.tobytes() + b"\0"
    return np.ndarray(len(buffer) // 3, "<u4", buffer, strides=3) & np.uint32(0xFFFFFF)


def _unpack_channels(pixels: np.ndarray) -> np.ndarray:
    """Unpack pixels into an array with one row per channel."""
    channels = np.empty((3, len(pixels)), dtype=np.uint8)
    channels[0], channels[1], channels[2] = pixels, pixels >> 8, pixels >> 16
    return channels


def _blend(corners: list[np.ndarray], y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Bilinearly interpolate packed ``corners``: upper left, upper right, lower left, lower right."""
    upper, upper_right, lower, lower_right = (
        _unpack_channels(c).astype(np.float32) for c in corners
    )
    lower_weight = y - np.floor(y)
    right_weight = x - np.floor(x)
    upper += right_weight * (upper_right - upper)
    lower += right_weight * (lower_right - lower)
    red, green, blue = np.rint(upper + lower_weight * (lower - upper)).astype(np.int32)
    return red | green << 8 | blue << 16
