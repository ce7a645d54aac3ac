"""Read any number of shapefile layers into one table.

A layer consists of the (file_path, content) rows that share a path, ignoring the extension. Its files are
never grouped into one task: the .shp and .dbf are each split into records by the task that reads them, then
Spark joins records to shapes and decodes the fields. Geometry is built only for jobs that need it.
"""

import struct
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    decode,
    expr,
    lit,
    make_valid_utf8,
    map_keys,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aquatally.execution import materialize
from aquatally.functions.numbers import finite_or_null, parse_number
from aquatally.operators.screening import first_failure_reason
from aquatally.sources import shapefile

STATUS_OK = "ok"
_RECORDS_PER_BATCH = 2_000
_EXTENSION_PATTERN = r"\.([^./]*)\z"
_SUMMARY_SCHEMA = pa.schema(
    {
        "layer": pa.string(),
        "extension": pa.string(),
        "records": pa.int64(),
        "blanks": pa.int64(),
        "fields": pa.map_(
            pa.string(), pa.struct({"start": pa.int32(), "width": pa.int32()})
        ),
        "text": pa.string(),
    }
)

# Pickle both modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(shapefile)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inspect_layers(
    files: DataFrame, required_fields: Column | Sequence[str] = ()
) -> DataFrame:
    """Return one row per layer with its record counts, ``fields``, ``crs``, ``missing_fields`` and ``status``.

    ``required_fields`` is a list, or an array expression over ``layer``. The status is the first of
    missing_file, unreadable, count_mismatch and missing_field that applies, otherwise ok. Values derived
    from a missing or unreadable file are null.
    """
    if not isinstance(required_fields, Column):
        required_fields = lit(list(required_fields)).cast("array<string>")
    content_to_parse = expr("if(extension IN ('shp', 'dbf', 'prj'), content, NULL)")
    summaries = (
        _parse_layer_paths(files)
        .withColumn("content", content_to_parse)
        .mapInArrow(_summarize_files, from_arrow_schema(_SUMMARY_SCHEMA))
    )
    validation_rules = {
        "missing_file": expr("has_shp AND has_dbf"),
        "unreadable": expr("shape_records IS NOT NULL AND dbf_records IS NOT NULL"),
        "count_mismatch": expr("shape_records = dbf_records"),
        "missing_field": expr("missing_fields = ''"),
    }
    return (
        summaries.groupBy("layer")
        .agg(
            expr("bool_or(extension = 'shp') AS has_shp"),
            expr("bool_or(extension = 'dbf') AS has_dbf"),
            expr("bool_or(extension = 'cpg') AS is_utf8"),
            expr("max(records) FILTER (WHERE extension = 'shp') AS shape_records"),
            expr("max(blanks) FILTER (WHERE extension = 'shp') AS null_shapes"),
            expr("max(records) FILTER (WHERE extension = 'dbf') AS dbf_records"),
            expr("max(blanks) FILTER (WHERE extension = 'dbf') AS deleted_records"),
            any_value("fields", ignoreNulls=True).alias("fields"),
            F.max("text").alias("crs"),
        )
        .withColumn(
            "missing_fields",
            array_join(array_except(required_fields, map_keys("fields")), ","),
        )
        .withColumn(
            "status", coalesce(first_failure_reason(validation_rules), lit(STATUS_OK))
        )
    )


@dataclass(frozen=True)
class LayerScan:
    """A shapefile scan that exposes the records of valid layers and lists the rejected layers."""

    files: DataFrame
    inventory: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """One (layer, reason, missing_fields) row per rejected layer."""
        invalid_layers = self.inventory.where(col("status") != STATUS_OK)
        return invalid_layers.selectExpr("layer", "status AS reason", "missing_fields")

    def attributes(self, field_types: Mapping[str, str]) -> DataFrame:
        """Return non-deleted records with layer, 1-based record_no, the fields in ``field_types`` and crs.

        Supported types are string and double. A field is null if it is missing from the layer, blank or an
        invalid number. Text is decoded as UTF-8 if the layer has a .cpg file, and as Latin-1 otherwise.
        """

        def decode_field(name: str) -> Column:
            field_layout = col("fields")[name]
            raw_bytes = substring(
                "record", field_layout["start"], field_layout["width"]
            )
            utf8 = when(col("is_utf8"), make_valid_utf8(raw_bytes.cast("string")))
            return nullif(
                btrim(utf8.otherwise(decode(raw_bytes, "ISO-8859-1")), lit(" \0")),
                lit(""),
            )

        numeric_cols = {
            name: finite_or_null(parse_number(col(name)))
            for name, dtype in field_types.items()
            if dtype == "double"
        }
        return (
            _extract_records(self.files, "dbf", shapefile.dbf_records, "record")
            .join(self.inventory.where(col("status") == STATUS_OK), "layer")
            .select(
                "layer",
                "record_no",
                *(decode_field(name).alias(name) for name in field_types),
                "crs",
            )
            .withColumns(numeric_cols)
        )

    def features(self, field_types: Mapping[str, str]) -> DataFrame:
        """Return ``attributes`` with each record's ``geometry`` as a WKB MultiPolygon, or null for a null shape."""
        shapes = _extract_records(
            self.files, "shp", shapefile.shp_geometries, "geometry"
        )
        return self.attributes(field_types).join(
            shapes.hint("merge"), ["layer", "record_no"], "left"
        )


def scan_layers(
    files: DataFrame, required_fields: Column | Sequence[str] = ()
) -> LayerScan:
    """Inspect the layers eagerly and return a scan backed by the materialized inventory."""
    return LayerScan(files, materialize(inspect_layers(files, required_fields)))


def _parse_layer_paths(files: DataFrame) -> DataFrame:
    return files.select(
        regexp_replace("file_path", _EXTENSION_PATTERN, "").alias("layer"),
        regexp_extract("file_path", _EXTENSION_PATTERN, 1).alias("extension"),
        "content",
    )


def _summarize_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(
            batch["layer"].to_pylist(),
            batch["extension"].to_pylist(),
            batch["content"],
            strict=True,
        )
        summaries = [
            {
                "layer": layer,
                "extension": extension,
                **_summarize_file(extension, content.as_py()),
            }
            for layer, extension, content in files
        ]
        yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)


def _summarize_file(extension: str, content: bytes) -> dict:
    """Count a file's total and blank records (null shapes or deleted records)."""
    if extension == "prj":
        return {"text": content.decode("utf-8", "replace")}
    if extension not in ("shp", "dbf"):
        return {}
    try:
        records = (
            shapefile.iter_shp_rings(content)
            if extension == "shp"
            else shapefile.dbf_records(content)
        )
        blank_mask = bytes(record is None for record in records)
        fields = (
            shapefile.parse_dbf_layout(content).fields if extension == "dbf" else None
        )
    except (ValueError, struct.error):
        return {}
    return {"records": len(blank_mask), "blanks": sum(blank_mask), "fields": fields}


def _extract_records(
    files: DataFrame,
    extension: str,
    parse_records: Callable[[bytes], Iterator[bytes | None]],
    output_col: str,
) -> DataFrame:
    """Return (layer, record_no, ``output_col``) for each non-blank record in files with the given extension."""

    def iter_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, bytes]]:
        for batch in batches:
            for layer, content in zip(
                batch["layer"].to_pylist(), batch["content"], strict=True
            ):
                try:
                    numbered_records = enumerate(
                        parse_records(content.as_py()), start=1
                    )
                    yield from (
                        (layer, record_no, record)
                        for record_no, record in numbered_records
                        if record is not None
                    )
                except (ValueError, struct.error):
                    # The inventory reports the layer as unreadable, and the join drops its records.
                    continue

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(batches)
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), ["layer", "record_no", output_col]
            )

    matching_files = _parse_layer_paths(
        files.where(col("file_path").endswith(f".{extension}"))
    )
    return matching_files.mapInArrow(
        extract_batches, f"layer string, record_no bigint, {output_col} binary"
    )
