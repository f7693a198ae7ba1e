"""The small helpers that run inside tasks."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.functions import pixels
from tabulark.functions.pixels import (
    POOLED_VALUES,
    colour_quantiles,
    resize_nearest,
    rotate,
)
from tabulark.functions.png import decode_png
from tabulark.functions.probability import chi_square_tail
from tests.files import png

# Colour type, samples per pixel and bits per sample.
PNG_FORMATS = [
    (0, 1, 1),
    (0, 1, 4),
    (0, 1, 16),
    (2, 3, 8),
    (2, 3, 16),
    (3, 1, 2),
    (4, 2, 8),
    (6, 4, 8),
]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 11),
    st.integers(1, 11),
    st.sampled_from(PNG_FORMATS),
    st.booleans(),
    st.permutations(range(5)),
)
def test_pictures_survive_every_way_of_storing_them(
    height, width, layout, interlaced, filters
):
    colour, channels, depth = layout
    chance = np.random.default_rng(height * width)
    samples = chance.integers(0, 2**depth, (height, width, channels))
    palette = chance.integers(0, 256, (4, 3), np.uint8) if colour == 3 else None
    if colour == 3:
        expected = palette[samples[:, :, 0]]
    else:
        scaled = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
        expected = scaled[:, :, [0, 1, 2] if channels >= 3 else [0, 0, 0]]
    content = png(samples, filters, colour, depth, interlaced, palette)
    found = decode_png(content, side=11).pixels
    np.testing.assert_array_equal(found, expected.astype(np.uint8), strict=True)
    with patch("tabulark.functions.png._BAND_BYTES", 30):
        *size, reduced = decode_png(content, side=4)
    assert size == [height, width]
    np.testing.assert_array_equal(resize_nearest(reduced, 4), resize_nearest(found, 4))


def test_every_cut_and_every_flipped_byte_is_noticed():
    content = png(np.arange(48).reshape(4, 4, 3))
    for at in range(len(content)):
        for damaged in (
            content[:at],
            content[:at] + bytes([content[at] ^ 1]) + content[at + 1 :],
        ):
            with pytest.raises(ValueError):
                decode_png(damaged, side=2)


def test_rotation_is_counter_clockwise():
    picture = np.random.default_rng(0).integers(0, 256, (16, 16, 3), np.uint8)
    np.testing.assert_array_equal(rotate(picture, 0), picture)
    np.testing.assert_array_equal(rotate(picture, 90), np.rot90(picture))


def test_rotation_blends_only_where_colours_meet():
    picture = resize_nearest(
        np.random.default_rng(0).integers(0, 256, (4, 4, 3), np.uint8), 256
    )
    with patch.object(pixels, "_blend", wraps=pixels._blend) as blend:
        turned = rotate(picture, 7)
    assert sum(len(call.args[1]) for call in blend.call_args_list) < 256**2 / 20

    rows, columns = np.mgrid[:256, :256] - 127.5
    source = (columns + 1j * rows) * np.exp(1j * np.radians(7)) + 127.5 + 127.5j
    y = source.imag.clip(0, 254.999999)
    x = source.real.clip(0, 254.999999)
    blended = sum(
        picture[row, column] * ((1 - abs(y - row)) * (1 - abs(x - column)))[:, :, None]
        for row in (y.astype(int), y.astype(int) + 1)
        for column in (x.astype(int), x.astype(int) + 1)
    )
    np.testing.assert_allclose(turned, blended, atol=0.51)


@pytest.mark.parametrize("side", [9, 90])
def test_pooling_gives_the_quantiles_with_and_without_runs(side):
    picture = resize_nearest(
        np.random.default_rng(0).integers(0, 256, (9, 9, 3), np.uint8), side
    )
    red, green, blue = picture.reshape(-1, 3).T.astype(int)
    planes = np.sort([red, green, blue, red - blue, green - red, blue - green])
    ranks = [int(share * side**2) for share in pixels._POOL_QUANTILES]
    np.testing.assert_array_equal(
        colour_quantiles(picture), planes[:, ranks].ravel() / 255
    )


def test_pooling_ignores_where_a_spot_lies():
    picture = np.full((64, 64, 3), 200, np.uint8)
    picture[:16, :16] = (90, 40, 0)
    pooled = colour_quantiles(picture)
    assert pooled.shape == (POOLED_VALUES,) and 40 / 255 in pooled
    np.testing.assert_array_equal(
        colour_quantiles(np.roll(picture, 32, axis=0)), pooled
    )


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (5.4, 1, 0.020137),
        (7.814728, 3, 0.05),
        (23.209251, 10, 0.01),
        (1074.679449, 1000, 0.05),
        (0, 0, 1),
    ],
)
def test_chi_square_tails_match_the_tables(statistic, dof, tail):
    assert chi_square_tail(statistic, dof) == pytest.approx(tail, abs=1e-6)
