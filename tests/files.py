"""Build small XLSX workbooks and PNG images for use as test inputs."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Mapping, Sequence
from itertools import cycle
from xml.sax.saxutils import escape

import numpy as np

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Adam7 interlacing pass number for each pixel of an 8x8 block.
_ADAM7_PATTERN = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777"
)
_ADAM7_PASS_GRID = np.array([list(row) for row in _ADAM7_PATTERN.split()], dtype=int)


def workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: bool = True
) -> bytes:
    """Build an ``.xlsx`` file whose worksheet parts are numbered in reverse sheet order."""
    string_table = []

    def render_cell(address: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        string_table.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts, sheets_xml, rels_xml = {}, "", ""
    for position, (name, rows) in enumerate(sheets.items()):
        part_path = f"worksheets/sheet{len(sheets) - position}.xml"
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[part_path] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" r:id="r{position}"/>'
        rels_xml += f'<Relationship Id="r{position}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part_path}"/>'
    rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts["sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(string_table)}</sst>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def png(
    samples: np.ndarray,
    filters: Sequence[int] = (0,),
    colour_type: int = 2,
    bit_depth: int = 8,
    interlaced: bool = False,
    palette: np.ndarray | None = None,
) -> bytes:
    """Encode a (height, width, channels) array as PNG, cycling through ``filters`` by scanline."""
    height, width, channels = samples.shape
    pass_grid = (
        np.tile(_ADAM7_PASS_GRID, (height, width))[:height, :width]
        if interlaced
        else None
    )
    filtered_data, filter_types = b"", cycle(filters)
    for pass_number in range(1, 8) if interlaced else [0]:
        rows = (
            [
                row[row_passes == pass_number]
                for row, row_passes in zip(samples, pass_grid)
            ]
            if interlaced
            else samples
        )
        scanlines = [_pack_bits(row.ravel(), bit_depth) for row in rows if row.size]
        for previous, scanline in zip([None, *scanlines], scanlines):
            filtered_data += _filter_scanline(
                next(filter_types),
                scanline,
                previous,
                max(1, channels * bit_depth // 8),
            )
    return build_png(
        (width, height, bit_depth, colour_type, 0, 0, interlaced),
        filtered_data,
        palette,
    )


def build_png(
    header: Sequence[int], filtered_data: bytes, palette: np.ndarray | None = None
) -> bytes:
    """Build a PNG file from the seven IHDR fields and the filtered scanlines."""
    compressed = zlib.compress(filtered_data)
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", *header))]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", compressed[:5]), (b"IDAT", compressed[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        len(body).to_bytes(4)
        + chunk_type
        + body
        + zlib.crc32(chunk_type + body).to_bytes(4)
        for chunk_type, body in chunks
    )


def _pack_bits(values: np.ndarray, bit_depth: int) -> list[int]:
    bits = "".join(f"{value:0{bit_depth}b}" for value in values.tolist())
    return [
        int(bits[start : start + 8].ljust(8, "0"), 2)
        for start in range(0, len(bits), 8)
    ]


def _filter_scanline(
    filter_type: int,
    scanline: list[int],
    previous: list[int] | None,
    bytes_per_pixel: int,
) -> bytes:
    previous = previous or [0] * len(scanline)
    filtered = [filter_type]
    for value, a, b, c in zip(
        scanline,
        [0] * bytes_per_pixel + scanline,
        previous,
        [0] * bytes_per_pixel + previous,
    ):
        paeth_candidates = sorted(
            (abs(a + b - c - neighbour), i, neighbour)
            for i, neighbour in enumerate((a, b, c))
        )
        filtered.append(
            (value - (0, a, b, (a + b) // 2, paeth_candidates[0][2])[filter_type]) % 256
        )
    return bytes(filtered)
