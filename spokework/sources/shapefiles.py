"""Read polygon shapefiles into DataFrames of attributes and longitude/latitude rings.

Both the shape index and the attribute file have fixed-size records, so each task seeks directly
to its own record range. Attribute parsing and vertex reprojection use column expressions.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokework.functions.projection import LambertConic
from spokework.schemas import BINARY, LONG, RINGS_TYPE, make_schema
from spokework.storage import files

_NULL_SHAPE = 0
_POLYGON_SHAPES = (5, 15, 25)
_FILE_HEADER_BYTES = 100
_RECORDS_SCHEMA = make_schema(gid=LONG, attributes=BINARY, rings=RINGS_TYPE)


class _DbfField(NamedTuple):
    name: str
    kind: bytes
    offset: int
    width: int
    decimals: int


class _DbfHeader(NamedTuple):
    records: int
    header_bytes: int
    record_bytes: int
    attributes: list[_DbfField]


def read_polygon_layer(
    spark: SparkSession,
    base_path: str,
    encoding: str = "UTF-8",
    records_per_task: int = 2000,
) -> DataFrame:
    """Read one row per record, with a 1-based `gid`, attributes with lowercased names, and `rings`.

    `base_path` is the path of the `.shp`, `.shx`, `.dbf` and `.prj` files without the extension.
    Vertex order is preserved, blank attributes are null, and a null shape has null rings.
    """
    base_path = files.qualify_path(spark, base_path)
    header = _read_dbf_header(base_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_index in batch["id"].to_pylist():
                count = min(records_per_task, header.records - start_index)
                yield _read_records(base_path, header, start_index, count)

    num_tasks = max(1, -(-header.records // records_per_task))
    records = spark.range(0, header.records, records_per_task, num_tasks).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )

    rings = F.col("rings")
    wkt = files.read_text(spark, f"{base_path}.prj")
    if "PROJCS" in wkt:
        projection = LambertConic.from_wkt(wkt)
        rings = F.transform(rings, lambda ring: projection.ring_to_degrees(ring))
    attribute_columns = (
        _parse_attribute(attribute, encoding) for attribute in header.attributes
    )
    return records.select("gid", *attribute_columns, rings.alias("rings"))


def _read_dbf_header(base_path: str) -> _DbfHeader:
    with files.open_file(f"{base_path}.dbf") as stream:
        record_count, header_bytes, record_bytes = struct.unpack(
            "<4xIHH20x", stream.read(32)
        )
        attributes, offset = [], 1
        while not (descriptor := stream.read(32)).startswith(b"\r"):
            name, field_type, width, decimals = struct.unpack(
                "<11sc4xBB14x", descriptor
            )
            name = name.partition(b"\0")[0].decode().lower()
            attributes.append(_DbfField(name, field_type, offset, width, decimals))
            offset += width
    return _DbfHeader(record_count, header_bytes, record_bytes, attributes)


def _parse_attribute(attribute: _DbfField, encoding: str) -> Column:
    padded = F.decode(
        F.substring("attributes", attribute.offset + 1, attribute.width), encoding
    )
    value = F.nullif(F.btrim(padded, F.lit(" \0")), F.lit(""))
    if attribute.kind in (b"N", b"F"):
        is_integer = attribute.kind == b"N" and attribute.decimals == 0
        value = value.try_cast("long" if is_integer else "double")
    return value.alias(attribute.name)


def _read_records(
    base_path: str, header: _DbfHeader, start_index: int, count: int
) -> pa.RecordBatch:
    with files.open_file(f"{base_path}.shx") as stream:
        index_data = stream.read_at(8 * count, _FILE_HEADER_BYTES + 8 * start_index)
    with files.open_file(f"{base_path}.dbf") as stream:
        record_bytes = header.record_bytes
        attribute_data = stream.read_at(
            record_bytes * count, header.header_bytes + record_bytes * start_index
        )
    with files.open_file(f"{base_path}.shp") as stream:
        # Offsets and lengths are in 16-bit words. Each offset points to a record's 8-byte header.
        index_entries = struct.iter_unpack(">II", index_data)
        rings = [
            _parse_rings(stream.read_at(2 * length, 2 * offset + 8))
            for offset, length in index_entries
        ]
    attributes = [
        attribute_data[record_bytes * i : record_bytes * (i + 1)] for i in range(count)
    ]
    gids = list(range(start_index + 1, start_index + count + 1))
    return pa.record_batch([gids, attributes, rings], to_arrow_schema(_RECORDS_SCHEMA))


def _parse_rings(shape: bytes) -> list[list[tuple[float, float]]] | None:
    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return None
    if shape_type not in _POLYGON_SHAPES:
        raise ValueError(f"Shape type {shape_type} is not a polygon")
    ring_count, vertex_count = struct.unpack_from("<ii", shape, 36)
    ring_offsets = np.frombuffer(shape, "<i4", ring_count, 44)
    vertices = np.frombuffer(shape, "<f8,<f8", vertex_count, 44 + 4 * ring_count)
    return [ring.tolist() for ring in np.split(vertices, ring_offsets)[1:]]
