"""Declare the input table schemas and load the tables from a data folder."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from aquatally.execution import nested_literal, distinct_values
from aquatally.operators.columns import (
    compute_once,
    conform_schema,
    normalize_headers,
    require_columns,
)
from aquatally.operators.reshape import union_by_name
from aquatally.sinks.files import parse_dataset_partition
from aquatally.sources.csv_tables import scan_csv_table
from aquatally.sources.deliveries import delivered_crosswalk, delivered_records
from aquatally.sources.files import (
    escape_glob,
    bind_to_session,
    number_lines,
    read_delivery,
    read_files,
    read_named_text,
    create_small_file_session,
)
from aquatally.sources.layers import STATUS_OK, scan_layers
from aquatally.storage import exists, list_names

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableSchema:
    """A table's declared schema. The ``optional`` columns are not required by the original reports."""

    ddl: str
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]


SCHEMAS = {
    "matrix_lines": TableSchema(
        "file_name string, dataset string, line_no bigint, line string"
    ),
    "source_files": TableSchema("file_path string, content binary"),
    "huc_monthly": TableSchema(
        "reading_id bigint, dataset string, huc12 string, year int, month int, rate_mgd double,"
        " received_at timestamp",
        optional=("reading_id", "received_at"),
    ),
    "huc_volume": TableSchema(
        "huc12 string, year int, month int, ps_cu_m3_mtot double"
    ),
    "wsa_annual": TableSchema(
        "sys_id string, year int, pop double, est_per_capita double"
    ),
    "wsa_monthly": TableSchema(
        "wsa_agidf string, year int, month int, ps_cu_m3_mtot double"
    ),
    "plant_annual": TableSchema(
        "row_ord bigint, plant_code string, plant_name string, county string, state string, year int,"
        " cooling_type string, cu_mgd double, wd_mgd double",
        optional=("row_ord", "plant_code", "plant_name", "state", "cooling_type"),
    ),
    "huc_state": TableSchema("huc12 string, stusps string, frac2 double"),
    # The job validates the frac_area_YYYY columns for the requested years.
    "huc_county": TableSchema("huc12 string, county_geoid string, county_name string"),
    "wsa_county": TableSchema(
        "row_ord bigint, wsa_agidf string, name string, state_name string, fraction double"
    ),
    "states": TableSchema(
        "stusps string, state_name string, geometry binary, crs string",
        optional=("state_name",),
    ),
    "counties": TableSchema(
        "county_geoid string, name string, stusps string, state_name string, geometry binary, crs string",
        optional=("county_geoid", "stusps", "state_name"),
    ),
}

# Reader function for each table that can be loaded from deliveries.
DELIVERY_READERS = {
    "plant_annual": delivered_records,
    "huc_state": delivered_crosswalk,
    "wsa_county": delivered_crosswalk,
}

# Maps column names to their shapefile field names, which are limited to ten characters.
_SHAPEFILE_FIELDS = {"county_geoid": "geoid", "row_ord": "record_no"}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a single table through a ``TableCatalog``."""
    return TableCatalog(spark, data_dir)[name]


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables."""
    return [load_table(spark, data_dir, name) for name in names]


class TableCatalog(Mapping[str, DataFrame]):
    """A mapping of names to input tables, each lazily loaded with its declared schema on first access.

    A table is read from its entry in ``paths``, falling back to the first of these found in ``data_dir``:

    - ``NAME.parquet``, a file or folder;
    - ``NAME.csv``, a file or a folder of files;
    - ``NAME.shp`` with its sidecar files;
    - for matrix_lines, the CSV matrices in ``matrices/dataset=DATASET/``;
    - for source_files, the files in ``plants/`` and ``layers/``.

    A path is read as CSV unless it ends in .parquet or .shp. ``matrices`` maps each matrix dataset to a file or
    folder, replacing all matrices in ``data_dir``. Column names are normalized, IDs remain strings, and a missing
    required column raises ``SchemaError``.

    ``deliveries`` takes precedence over all of these. It gives a file, folder or glob pattern of plant CSV files for
    plant_annual, or of shapefile layers for huc_state and wsa_county. Invalid deliveries are skipped without raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        paths: Mapping[str, str] | None = None,
        matrices: Mapping[str, str] | None = None,
        deliveries: Mapping[str, str] | None = None,
    ) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._paths = dict(paths or {})
        self._matrices = dict(matrices or {})
        self._deliveries = dict(deliveries or {})
        self._loaded: dict[str, DataFrame] = {}
        self._skipped: dict[str, DataFrame] = {}
        # Reports are built concurrently. Per-table locks prevent each from decoding the same crosswalk.
        self._loading = {name: Lock() for name in SCHEMAS}
        if unknown := sorted(self._paths.keys() - SCHEMAS.keys()):
            raise ValueError(f"Unknown table(s): {', '.join(unknown)}")
        if unknown := sorted(self._deliveries.keys() - DELIVERY_READERS.keys()):
            raise ValueError(
                f"Table(s) that cannot be read from deliveries: {', '.join(unknown)}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        with self._loading[name]:
            if name not in self._loaded:
                self._loaded[name] = self._load(name)
        return self._loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def skipped_input(self, name: str) -> DataFrame | None:
        """Return the files, layers and lines skipped when a table was loaded from CSV or deliveries, else None."""
        return self._skipped.get(name)

    @cached_property
    def matrix_paths(self) -> dict[str, str] | None:
        """The file or folder of each matrix dataset, or None if matrices are absent or given as a table of lines."""
        if self._matrices:
            return self._matrices
        if self._locate("matrix_lines") or not self._has("matrices"):
            return None
        folder = f"{self._data_dir}/matrices"
        partition_names = (
            name
            for name in list_names(self._spark, folder)
            if name.startswith("dataset=")
        )
        return {
            parse_dataset_partition(name): f"{folder}/{name}"
            for name in partition_names
        }

    def read_matrices(self, datasets: Iterable[str]) -> DataFrame:
        """Read the lines of the given datasets in ``matrix_paths`` without listing or opening other datasets' files."""
        session = create_small_file_session(self._spark)
        text_dfs = [
            read_named_text(session, self.matrix_paths[dataset]).withColumn(
                "dataset", lit(dataset)
            )
            for dataset in sorted(self.matrix_paths.keys() & datasets)
        ]
        if not text_dfs:
            return self._spark.createDataFrame([], SCHEMAS["matrix_lines"].ddl)
        return number_lines(
            bind_to_session(self._spark, union_by_name(text_dfs)),
            ["file_name", "dataset"],
        )

    def _has(self, name: str) -> bool:
        return self._data_dir is not None and exists(
            self._spark, f"{self._data_dir}/{name}"
        )

    def _locate(self, name: str) -> str | None:
        candidates = (f"{name}.{extension}" for extension in ("parquet", "csv", "shp"))
        return self._paths.get(name) or next(
            (f"{self._data_dir}/{file}" for file in candidates if self._has(file)), None
        )

    def _load(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        df = require_columns(normalize_headers(self._read(name)), schema.required, name)
        column_types = {
            column: dtype
            for column, dtype in schema.types.items()
            if column in df.columns
        }
        typed_df = conform_schema(df, column_types)
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        if parsed_columns := {
            column: col(column)
            for column in string_columns
            if column_types.get(column, "string") != "string"
        }:
            # Parse once, or a filter on year or month would reparse the string for every comparison.
            return compute_once(typed_df, parsed_columns).select(
                *(f"`{column}`" for column in typed_df.columns)
            )
        return typed_df

    def _read(self, name: str) -> DataFrame:
        if name in self._deliveries:
            return self._read_deliveries(name)
        if path := self._locate(name):
            if path.rstrip("/").endswith(".parquet"):
                return self._spark.read.parquet(path)
            return (
                _read_shapefile(self._spark, path, name)
                if path.endswith(".shp")
                else self._read_csv(path, name)
            )
        if name == "matrix_lines" and self.matrix_paths is not None:
            return self.read_matrices(self.matrix_paths)
        if name == "source_files" and (self._has("plants") or self._has("layers")):
            return read_files(self._spark, self._data_dir, "{plants,layers}/*")
        raise FileNotFoundError(
            f"{name} has no path, and the data folder no {name}.parquet, .csv or .shp"
        )

    def _read_deliveries(self, name: str) -> DataFrame:
        column_types = {
            column: dtype
            for column, dtype in SCHEMAS[name].types.items()
            if column != "row_ord"
        }
        records_df, self._skipped[name] = DELIVERY_READERS[name](
            read_delivery(self._spark, self._deliveries[name]), column_types
        )
        return records_df

    def _read_csv(self, path: str, name: str) -> DataFrame:
        required_columns = [
            column for column in SCHEMAS[name].required if column != "row_ord"
        ]
        records_df, self._skipped[name] = scan_csv_table(
            self._spark, path, required_columns, "row_ord" in SCHEMAS[name].types
        )
        return records_df


def list_matrix_datasets(tables: Tables) -> list[str]:
    """Return the sorted matrix dataset names. File-based matrices are listed without opening any files."""
    if isinstance(tables, TableCatalog) and tables.matrix_paths is not None:
        return sorted(tables.matrix_paths)
    return distinct_values(tables["matrix_lines"], "dataset")


def matrix_lines(
    tables: Tables, datasets: Sequence[str] | None = None, but: Sequence[str] = ()
) -> DataFrame:
    """Return the lines of ``datasets`` (default: all), excluding datasets in ``but``. Only matching files are read."""
    if isinstance(tables, TableCatalog) and tables.matrix_paths is not None:
        return tables.read_matrices(
            set(tables.matrix_paths if datasets is None else datasets) - set(but)
        )
    lines_df = tables["matrix_lines"]
    dataset = col("dataset")
    lines_df = (
        lines_df if datasets is None else lines_df.filter(dataset.isin(*datasets))
    )
    return lines_df.filter(~dataset.isin(*but)) if but else lines_df


def with_skipped_input(
    rejected_df: DataFrame,
    tables: Tables,
    names: Sequence[str],
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Union ``rejected_df`` with the named tables' skipped input, repeated for each of ``datasets`` if given."""
    skipped_dfs = (
        [tables.skipped_input(name) for name in names]
        if isinstance(tables, TableCatalog)
        else []
    )
    extra_columns = (
        {}
        if datasets is None
        else {"dataset": explode(nested_literal(list(datasets), "array<string>"))}
    )
    return union_by_name(
        [
            rejected_df,
            *(df.withColumns(extra_columns) for df in skipped_dfs if df is not None),
        ]
    )


def _read_shapefile(spark: SparkSession, path: str, name: str) -> DataFrame:
    folder, _, stem = path.removesuffix(".shp").rpartition("/")
    scan = scan_layers(
        read_files(
            spark,
            escape_glob(folder or "."),
            f"{escape_glob(stem)}.{{shp,dbf,prj,cpg}}",
        )
    )
    layer = scan.inventory.first()
    if layer.status != STATUS_OK:
        raise ValueError(f"The layer {path} cannot be read: {layer.status}")
    # As with CSV, read all fields as strings. Declared columns are cast later.
    fields = [
        field
        for field in layer.fields
        if field not in ("layer", "record_no", "geometry", "crs")
    ]
    renames = {
        field: column
        for column, field in _SHAPEFILE_FIELDS.items()
        if column in SCHEMAS[name].types
    }
    features_df = scan.features(dict.fromkeys(fields, "string")).drop(*renames.values())
    return features_df.withColumnsRenamed(renames).drop("layer", "record_no")
