"""Read tables delivered as many files from many providers, rejecting invalid files without failing the job.

Each reader decodes its files once and materializes the result to shared storage for reuse across reports.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from aquatally.execution import materialize
from aquatally.sources.layers import scan_layers
from aquatally.sources.records import RecordScan, scan_records


def delivered_records(files: DataFrame, types: Mapping[str, str]) -> RecordScan:
    """Read records as strings, with file_name and line_no, from the CSV files that have all columns in ``types``."""
    scan = scan_records(files, list(types), materialize)
    return RecordScan(*(df.withColumnRenamed("file_path", "file_name") for df in scan))


def delivered_crosswalk(files: DataFrame, types: Mapping[str, str]) -> RecordScan:
    """Read records, including duplicates, from the valid shapefile layers that have all fields in ``types``.

    row_ord increases by layer and then by record, but is not consecutive. No geometry is built. Invalid layers are
    rejected as (file_name, reason, missing_fields).
    """
    scan = scan_layers(files, list(types))
    # Materialize before sorting: orderBy samples its input, which would otherwise decode the layers twice.
    sorted_df = materialize(scan.attributes(types).drop("crs")).orderBy(
        "layer", "record_no"
    )
    numbered_df = materialize(
        sorted_df.select(monotonically_increasing_id().alias("row_ord"), *types)
    )
    return RecordScan(
        numbered_df, scan.rejected.withColumnRenamed("layer", "file_name")
    )
