"""Load and validate updated crosswalk layers, and maintain the crosswalk tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from aquatally.functions.numbers import or_zero
from aquatally.operators.apportion import unpivot_weights
from aquatally.operators.columns import geometry_as_hex, rename_checked
from aquatally.operators.joins import salted_lookup
from aquatally.operators.reshape import union_by_name
from aquatally.plans.crosswalks import (
    STATE_COUNTY_KEY,
    WATERSHED_COUNTY_KEY,
    irrigation_weights,
    compute_supply_weights,
)
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import compute_service_area_withdrawals
from aquatally.sinks.files import store_table, store_with_quarantine
from aquatally.sources.layers import inspect_layers, scan_layers
from aquatally.sources.tables import load_table, load_tables
from aquatally.storage import new_temp_path

LAYER_PREFIX = "layers/"
STATE_LAYER_PREFIX = "layers/huc_state"
SERVICE_AREA_LAYER_PREFIX = "layers/wsa_county"
STATE_FIELDS = {"huc12": "string", "stusps": "string", "frac2": "double"}
SERVICE_AREA_FIELDS = {
    "wsa_agidf": "string",
    "name": "string",
    "state_name": "string",
    "fraction": "double",
}


def validate_layers(source_files: DataFrame) -> DataFrame:
    """Return one row per layer with its status, missing required fields and record counts."""
    required_fields = when(
        col("layer").startswith(STATE_LAYER_PREFIX), lit(sorted(STATE_FIELDS))
    ).otherwise(lit(sorted(SERVICE_AREA_FIELDS)))
    return inspect_layers(
        _filter_by_path_prefix(source_files, LAYER_PREFIX), required_fields
    ).select(
        "layer",
        "status",
        "missing_fields",
        "shape_records",
        "null_shapes",
        "dbf_records",
        "deleted_records",
        isnotnull("crs").alias("has_crs"),
    )


def replace_service_areas(wsa_county: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all crosswalk rows for each service area in ``updates`` with its new rows.

    Retained rows keep their row_ord; new rows carry their layer and record_no.
    """
    retained = salted_lookup(
        wsa_county,
        updates.select("wsa_agidf").distinct(),
        ["wsa_agidf"],
        "row_ord",
        "left_anti",
    )
    return union_by_name([retained, updates.drop("crs")])


def compare_crosswalks(
    wsa_annual: DataFrame, old_crosswalk: DataFrame, new_crosswalk: DataFrame
) -> DataFrame:
    """Compute each county-year's corrected withdrawal under both crosswalks; null where one has no match."""
    crosswalks = {"old": old_crosswalk, "new": new_crosswalk}
    weights = union_by_name(
        compute_supply_weights(df).withColumnRenamed("weight", name)
        for name, df in crosswalks.items()
    )
    return (
        compute_service_area_withdrawals(wsa_annual, Rules.CORRECTED)
        .join(weights, "wsa_agidf")
        .groupBy(*STATE_COUNTY_KEY, "year")
        .agg(
            *(
                F.sum(or_zero("wd_mgd") * col(name)).alias(f"{name}_mgd")
                for name in crosswalks
            )
        )
    )


def _filter_by_path_prefix(source_files: DataFrame, prefix: str) -> DataFrame:
    return source_files.filter(col("file_path").startswith(prefix))


def scan_boundary_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all shapefile layers into one table of attributes and geometry, and quarantine rejected layers."""
    output_dir = output_dir or new_temp_path(spark, "layers")
    scan = scan_layers(
        _filter_by_path_prefix(
            load_table(spark, data_dir, "source_files"), LAYER_PREFIX
        )
    )
    fields = STATE_FIELDS | SERVICE_AREA_FIELDS
    features = scan.features(fields).select(
        "layer", "record_no", *fields, "geometry", "crs"
    )
    store_fn = partial(
        store_table,
        rename_checked(features, {"name": "county"}),
        f"{output_dir}/features",
    )
    return geometry_as_hex(
        store_with_quarantine(
            store_fn, scan.rejected, f"{output_dir}/quarantine/features"
        )
    )


def layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every shapefile layer for missing files, missing fields and mismatched record counts."""
    return validate_layers(load_table(spark, data_dir, "source_files"))


def crosswalk_replacement_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the county crosswalk with updated service areas, and compare county withdrawals before and after."""
    output_dir = output_dir or new_temp_path(spark, "crosswalks")
    source_files, wsa_county, wsa_annual = load_tables(
        spark, data_dir, "source_files", "wsa_county", "wsa_annual"
    )
    scan = scan_layers(
        _filter_by_path_prefix(source_files, SERVICE_AREA_LAYER_PREFIX),
        list(SERVICE_AREA_FIELDS),
    )
    new_crosswalk = replace_service_areas(
        wsa_county, scan.attributes(SERVICE_AREA_FIELDS)
    )
    store_fn = partial(store_table, new_crosswalk, f"{output_dir}/redrawn_wsa_county")
    stored_crosswalk = store_with_quarantine(
        store_fn, scan.rejected, f"{output_dir}/quarantine/redrawn_wsa_county"
    )
    return compare_crosswalks(wsa_annual, wsa_county, stored_crosswalk)


def unpivot_crosswalk_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the irrigation crosswalk in long format, with one weight per watershed, county and year."""
    output_dir = output_dir or new_temp_path(spark, "crosswalks")
    weights = irrigation_weights(load_table(spark, data_dir, "huc_county"))
    return store_table(
        unpivot_weights(weights, WATERSHED_COUNTY_KEY),
        f"{output_dir}/irrigation_weights",
    )
