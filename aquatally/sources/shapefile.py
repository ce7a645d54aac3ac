"""Low-level binary shapefile parsing, for which Spark has no built-in functions.

Layouts follow the ESRI Shapefile Technical Description (1998) and the dBASE III format. Every function
raises ``ValueError`` or ``struct.error`` for a truncated or malformed file.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_SHP_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_NULL_SHAPE = 0
# Polygon, PolygonZ and PolygonM, which all start with the same two-dimensional rings.
_POLYGON_SHAPES = (5, 15, 25)
_RING_STARTS_AT = 44
_POINT_BYTES = 16

_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6

_DBASE_VERSION = 3
_DBF_ENTRY_BYTES = 32
_DBF_HEADER_END = b"\r"
_DBF_DELETED = b"*"


class DbfLayout(NamedTuple):
    """Record offsets in a .dbf file, and each field's (1-based offset, width) in a record, by lowercase name."""

    starts: range
    fields: dict[str, tuple[int, int]]


def parse_dbf_layout(content: bytes) -> DbfLayout:
    """Parse and validate the header of a .dbf file."""
    version, record_count, header_bytes, record_bytes = struct.unpack_from(
        "<B3xIHH", content
    )
    end_offset = header_bytes + record_count * record_bytes
    if version & 0x07 != _DBASE_VERSION or end_offset > len(content):
        raise ValueError("not a whole dBASE III file")
    fields, field_offset = {}, len(_DBF_DELETED)
    for descriptor_offset in range(_DBF_ENTRY_BYTES, header_bytes, _DBF_ENTRY_BYTES):
        if (
            content.startswith(_DBF_HEADER_END, descriptor_offset)
            and field_offset <= record_bytes
        ):
            return DbfLayout(range(header_bytes, end_offset, record_bytes), fields)
        name, width = struct.unpack_from("<11s5xB", content, descriptor_offset)
        fields.setdefault(
            name.split(b"\0")[0].decode("latin-1").strip().lower(),
            (field_offset + 1, width),
        )
        field_offset += width
    raise ValueError("the field list does not fit the header")


def dbf_records(content: bytes) -> Iterator[bytes | None]:
    """Yield each record's bytes in file order, or None for a record marked as deleted."""
    record_offsets = parse_dbf_layout(content).starts
    for offset in record_offsets:
        yield (
            None
            if content.startswith(_DBF_DELETED, offset)
            else content[offset : offset + record_offsets.step]
        )


def iter_shp_rings(content: bytes) -> Iterator[list[memoryview] | None]:
    """Yield each shape's rings in file order as packed (x, y) doubles, or None for a null shape."""
    file_code, word_count = struct.unpack_from(">i20xi", content)
    if file_code != _SHP_FILE_CODE or not _SHP_HEADER_BYTES <= 2 * word_count <= len(
        content
    ):
        raise ValueError("not a whole .shp file")
    remaining = memoryview(content)[_SHP_HEADER_BYTES : 2 * word_count]
    while remaining:
        (word_count,) = struct.unpack_from(">4xI", remaining)
        shape = remaining[8 : 8 + 2 * word_count]
        remaining = remaining[8 + 2 * word_count :]
        if len(shape) < 2 * word_count:
            raise ValueError("the last shape is cut short")
        yield _parse_rings(shape)


def shp_geometries(content: bytes) -> Iterator[bytes | None]:
    """Yield each shape in file order as a little-endian WKB MultiPolygon, or None for a null shape."""
    for rings in iter_shp_rings(content):
        yield None if rings is None else _encode_multipolygon(rings)


def _parse_rings(shape: memoryview) -> list[memoryview] | None:
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    ring_count, point_count = struct.unpack_from("<II", shape, _RING_STARTS_AT - 8)
    ring_offsets = [
        *struct.unpack_from(f"<{ring_count}I", shape, _RING_STARTS_AT),
        point_count,
    ]
    points = shape[_RING_STARTS_AT + 4 * ring_count :]
    if ring_offsets != sorted(ring_offsets) or len(points) < point_count * _POINT_BYTES:
        raise ValueError("the rings do not fit their shape")
    return [
        points[start * _POINT_BYTES : stop * _POINT_BYTES]
        for start, stop in pairwise(ring_offsets)
    ]


def _encode_multipolygon(rings: list[memoryview]) -> bytes:
    """Encode rings as WKB. A clockwise ring starts a polygon; subsequent counter-clockwise rings are its holes."""
    polygons: list[list[bytes]] = []
    for ring in rings:
        if not polygons or _is_clockwise(ring):
            polygons.append([])
        polygons[-1].append(struct.pack("<I", len(ring) // _POINT_BYTES) + ring)
    return _encode_wkb(
        _WKB_MULTIPOLYGON, [_encode_wkb(_WKB_POLYGON, polygon) for polygon in polygons]
    )


def _encode_wkb(kind: int, parts: list[bytes]) -> bytes:
    return struct.pack("<BII", 1, kind, len(parts)) + b"".join(parts)


def _is_clockwise(ring: memoryview) -> bool:
    points = np.frombuffer(ring, "<f8").reshape(-1, 2)
    # Use coordinates relative to the first point to preserve precision for small rings far from the origin.
    x, y = (points - points[:1]).T
    return bool(x[:-1] @ y[1:] < x[1:] @ y[:-1])
