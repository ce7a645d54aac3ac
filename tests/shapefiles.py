"""Helpers for building small shapefiles and parsing WKB into rings."""

import struct
from collections.abc import Sequence
from io import BytesIO
from itertools import accumulate

Ring = Sequence[tuple[float, float]]


def make_square_ring(
    x: float, y: float, size: float = 1.0
) -> list[tuple[float, float]]:
    """Return a clockwise (exterior) square ring. Reverse it to get a hole."""
    return [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]


def build_shp_file(
    shapes: Sequence[Sequence[Ring] | None], shape_type: int = 5
) -> bytes:
    body = b""
    for record_no, rings in enumerate(shapes, start=1):
        if rings is None:
            shape = struct.pack("<i", 0)
        else:
            *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
            shape = struct.pack(
                f"<i32x2i{len(rings)}i",
                shape_type,
                len(rings),
                num_points,
                *ring_offsets,
            )
            shape += b"".join(
                struct.pack("<2d", *point) for ring in rings for point in ring
            )
            shape += bytes(16 + 8 * num_points) if shape_type == 15 else b""
        body += struct.pack(">2i", record_no, len(shape) // 2) + shape
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
        "<2i64x", 1000, shape_type
    )
    return header + body


def build_dbf_file(
    fields: Sequence[str],
    records: Sequence[Sequence],
    deleted: Sequence[int] = (),
    encoding: str = "latin-1",
) -> bytes:
    """Build a DBF file with 24-byte fields. ``deleted`` lists the 1-based record numbers to mark as deleted."""
    field_width = 24
    content = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    for name in fields:
        field_type = b"N" if name.lower().startswith("frac") else b"C"
        content += struct.pack("<11sc4xB15x", name.encode(), field_type, field_width)
    content += b"\r"
    for record_no, record in enumerate(records, start=1):
        content += b"*" if record_no in deleted else b" "
        content += b"".join(
            str(value).encode(encoding).ljust(field_width) for value in record
        )
    return content + b"\x1a"


def build_layer_files(
    stem: str, fields: Sequence[str], records: Sequence[Sequence]
) -> list[tuple[str, bytes]]:
    """Return the (path, content) pairs of a valid UTF-8 layer with one square per record."""
    return [
        (
            f"{stem}.shp",
            build_shp_file(
                [[make_square_ring(index, 0)] for index in range(len(records))]
            ),
        ),
        (f"{stem}.dbf", build_dbf_file(fields, records, encoding="utf-8")),
        (f"{stem}.prj", b'GEOGCS["Test"]'),
        (f"{stem}.cpg", b"UTF-8"),
    ]


def parse_wkb_polygons(wkb: bytes) -> list[list[Ring]]:
    """Return the rings of each polygon in a little-endian WKB MultiPolygon."""
    stream = BytesIO(wkb)

    def unpack(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_part_range(expected_type: int) -> range:
        byte_order, geometry_type, num_parts = unpack("<BII")
        assert (byte_order, geometry_type) == (1, expected_type)
        return range(num_parts)

    polygons = [
        [[unpack("<2d") for _ in range(*unpack("<I"))] for _ in read_part_range(3)]
        for _ in read_part_range(6)
    ]
    assert not stream.read()
    return polygons
