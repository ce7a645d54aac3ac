"""Prepare the three crosswalks and the county layer for joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquatally.functions.periods import REPORT_YEARS
from aquatally.functions.text import COUNTY_CODE_LENGTH, pad_code
from aquatally.operators.apportion import compute_fixed_weights, compute_yearly_weights
from aquatally.operators.columns import rename_checked

FRACTION_COLUMN_TEMPLATE = "frac_area_{}"
STATE_COUNTY_KEY = ("state", "county")
# The STATE_COUNTY_KEY columns in report display and sort order.
COUNTY_STATE_COLUMNS = ("county", "state")
WATERSHED_COUNTY_KEY = ("huc12", "county_geoid")


def prepare_county_layer(counties: DataFrame) -> DataFrame:
    """Rename the county layer's ``name`` column to ``county``."""
    return rename_checked(counties, {"name": "county"}, "The county layer")


def key_counties_by_state_code(counties: DataFrame) -> DataFrame:
    """Return the county layer with the two-letter state code as ``state``, for joining to plants."""
    return rename_checked(
        prepare_county_layer(counties), {"stusps": "state"}, "The county layer"
    )


def key_counties_by_state_name(counties: DataFrame) -> DataFrame:
    """Return the county layer with the full state name as ``state``, for joining to service areas."""
    return rename_checked(
        prepare_county_layer(counties), {"state_name": "state"}, "The county layer"
    )


def prepare_service_area_layer(wsa_county: DataFrame) -> DataFrame:
    """Rename the service-area crosswalk's region columns to ``county`` and ``state``."""
    return rename_checked(
        wsa_county, {"name": "county", "state_name": "state"}, "The service-area layer"
    )


def compute_state_weights(huc_state: DataFrame) -> DataFrame:
    """Return each watershed's share in each state as (huc12, stusps, pieces, weight)."""
    return compute_fixed_weights(huc_state, ["huc12", "stusps"], "frac2")


def compute_supply_weights(wsa_county: DataFrame) -> DataFrame:
    """Return each service area's share in each county as (wsa_agidf, state, county, pieces, weight)."""
    return compute_fixed_weights(
        prepare_service_area_layer(wsa_county),
        ["wsa_agidf", *STATE_COUNTY_KEY],
        "fraction",
    )


def pad_irrigation_crosswalk_codes(huc_county: DataFrame) -> DataFrame:
    """Zero-pad ``huc12`` and ``county_geoid`` in the irrigation crosswalk to restore their leading zeros."""
    return huc_county.withColumns(
        {
            "huc12": pad_code(col("huc12")),
            "county_geoid": pad_code(col("county_geoid"), COUNTY_CODE_LENGTH),
        }
    )


def irrigation_weights(
    huc_county: DataFrame,
    keys: Sequence[str] = WATERSHED_COUNTY_KEY,
    years: range = REPORT_YEARS,
) -> DataFrame:
    """Return the yearly shares of each watershed's irrigated area as (``keys``, pieces, weights, masked)."""
    return compute_yearly_weights(
        pad_irrigation_crosswalk_codes(huc_county),
        keys,
        FRACTION_COLUMN_TEMPLATE,
        years,
    )
