"""Summaries of the county reports: an all-sector water budget and original versus corrected totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from aquatally.execution import materialize
from aquatally.functions.numbers import or_zero
from aquatally.operators.reshape import union_by_name
from aquatally.plans.crosswalks import (
    STATE_COUNTY_KEY,
    key_counties_by_state_code,
    key_counties_by_state_name,
)
from aquatally.plans.readings import IRRIGATION_CONSUMPTION, IRRIGATION_WITHDRAWAL
from aquatally.plans.reports import irrigation, supply, thermoelectric
from aquatally.plans.reports.state import compute_matrix_volumes
from aquatally.sources.tables import TableCatalog, Tables

SECTORS = ("te", "ps", "ir")
USE_TYPES = ("wd", "cu")


def build_county_budget(tables: Tables) -> DataFrame:
    """Compute corrected withdrawal and consumption per county ID and year, by sector and in total.

    Plants and service areas identify their county by name. If two counties in a state share a name, the
    value is assigned to the one with the smaller ID to avoid double counting.
    """
    counties = tables["counties"]
    wsa_county = tables["wsa_county"]

    def resolve_county_ids(
        totals: DataFrame, county_lookup: DataFrame, sector: str
    ) -> DataFrame:
        county_ids = county_lookup.groupBy(*STATE_COUNTY_KEY).agg(
            F.min("county_geoid").alias("county_geoid")
        )
        measure_exprs = (f"{use}_mgd AS {sector}_{use}_mgd" for use in USE_TYPES)
        return totals.join(county_ids, list(STATE_COUNTY_KEY)).selectExpr(
            "county_geoid", "year", *measure_exprs
        )

    plant_totals = thermoelectric.compute_plant_totals(tables["plant_annual"], counties)
    supply_withdrawal = supply.withdrawal_totals(tables["wsa_annual"], wsa_county)
    supply_consumption = supply.consumption_totals(tables["wsa_monthly"], wsa_county)
    volumes = compute_matrix_volumes(irrigation.scan_irrigation(tables))
    irrigation_totals = irrigation.compute_irrigation_totals(
        volumes, tables["huc_county"]
    )
    sector_totals = [
        resolve_county_ids(plant_totals, key_counties_by_state_code(counties), "te"),
        resolve_county_ids(
            union_by_name([supply_withdrawal, supply_consumption]),
            key_counties_by_state_name(counties),
            "ps",
        ),
        irrigation_totals.join(counties, "county_geoid", "left_semi").selectExpr(
            "county_geoid",
            "year",
            f"if(dataset = '{IRRIGATION_WITHDRAWAL}', mgd, NULL) AS ir_wd_mgd",
            f"if(dataset = '{IRRIGATION_CONSUMPTION}', mgd, NULL) AS ir_cu_mgd",
        ),
    ]
    columns_by_use = {
        use: [f"{sector}_{use}_mgd" for sector in SECTORS] for use in USE_TYPES
    }
    return (
        union_by_name(sector_totals)
        .groupBy("county_geoid", "year")
        .agg(
            *(
                F.sum(name).alias(name)
                for names in columns_by_use.values()
                for name in names
            )
        )
        .withColumns(
            {
                f"total_{use}_mgd": sum(map(or_zero, names))
                for use, names in columns_by_use.items()
            }
        )
    )


def compare_rules(tables: Tables) -> DataFrame:
    """Compute national totals per county measure and year under both rule sets, and their ratio."""
    plants = tables["plant_annual"]
    counties = tables["counties"]
    huc_county = tables["huc_county"]
    wsa_annual = tables["wsa_annual"]
    wsa_monthly = tables["wsa_monthly"]
    wsa_county = tables["wsa_county"]
    scan = irrigation.scan_irrigation(tables)
    volumes = materialize(compute_matrix_volumes(scan))
    original_totals = _union_measures(
        "original_mgd",
        plants=thermoelectric.compute_plant_totals_by_county_name(plants, counties),
        withdrawn=supply.withdrawal_by_name(wsa_annual, wsa_county),
        consumed=supply.consumption_by_name(wsa_monthly, wsa_county),
        irrigated=irrigation.fill_county_years(
            irrigation.compute_original_irrigation_sums(scan, volumes, huc_county)
        ),
    )
    corrected_totals = _union_measures(
        "corrected_mgd",
        plants=thermoelectric.compute_plant_totals(plants, counties),
        withdrawn=supply.withdrawal_totals(wsa_annual, wsa_county),
        consumed=supply.consumption_totals(wsa_monthly, wsa_county),
        irrigated=irrigation.compute_irrigation_totals(volumes, huc_county),
    )
    return (
        union_by_name([original_totals, corrected_totals])
        .groupBy("measure", "year")
        .agg(
            F.sum("original_mgd").alias("original_mgd"),
            F.sum("corrected_mgd").alias("corrected_mgd"),
        )
        .withColumn("ratio", try_divide("original_mgd", "corrected_mgd"))
    )


def _union_measures(
    value_column: str,
    plants: DataFrame,
    withdrawn: DataFrame,
    consumed: DataFrame,
    irrigated: DataFrame,
) -> DataFrame:
    """Union the four sets of county totals in long format: (measure, year, ``value_column``)."""
    return union_by_name(
        [
            plants.selectExpr(
                "year", "stack(2, 'te_cu', cu_mgd, 'te_wd', wd_mgd) AS (measure, mgd)"
            ),
            withdrawn.selectExpr("year", "'ps_wd' AS measure", "wd_mgd AS mgd"),
            consumed.selectExpr("year", "'ps_cu' AS measure", "cu_mgd AS mgd"),
            irrigated.selectExpr("year", "dataset AS measure", "mgd"),
        ]
    ).withColumnRenamed("mgd", value_column)


def county_water_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the withdrawal and consumption budget per county and year across all three sectors."""
    return build_county_budget(TableCatalog(spark, data_dir))


def original_vs_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county report's national total under the original and corrected rules."""
    return compare_rules(TableCatalog(spark, data_dir))
