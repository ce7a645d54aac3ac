"""Publish a full release directly from raw files, with an explicit path for each input.

A dataset's path is a file or a directory, and only the files of the requested datasets are opened.
Skipped files, layers and lines are listed under ``rejected/`` with the reason. Boundaries may be a shapefile or
Parquet. Both functions overwrite existing output for their datasets, then read back and return the published cells.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aquatally.plans.readings import IRRIGATION_DATASETS
from aquatally.plans.reports.batch import (
    read_county_cells,
    run_county_batch,
    run_state_batch,
    read_state_cells,
)
from aquatally.plans.reports.rules import Rules
from aquatally.plans.reports.supply import SUPPLY_CONSUMPTION, SUPPLY_WITHDRAWAL
from aquatally.plans.reports.thermoelectric import THERMOELECTRIC
from aquatally.sources.tables import TableCatalog


def publish_state_release(
    spark: SparkSession,
    datasets: Mapping[str, str],
    output_dir: str,
    *,
    crosswalk: str,
    states: str,
    rules: Rules,
) -> DataFrame:
    """Publish a state report and a map for each dataset.

    Args:
        datasets: Input path by dataset name: CSV volumes for ps_cu, and CSV matrices for any other dataset.
        crosswalk: A shapefile, directory or glob pattern for the watershed-to-state crosswalk layers.
        states: Path to the state boundaries.
    """
    tables = TableCatalog(
        spark,
        None,
        paths=_drop_unset_paths(
            states=states, huc_volume=datasets.get(SUPPLY_CONSUMPTION)
        ),
        matrices={
            dataset: path
            for dataset, path in datasets.items()
            if dataset != SUPPLY_CONSUMPTION
        },
        deliveries={"huc_state": crosswalk},
    )
    return read_state_cells(
        spark,
        output_dir,
        run_state_batch(tables, output_dir, list(datasets), rules=rules),
    )


def publish_county_release(
    spark: SparkSession,
    datasets: Mapping[str, str],
    output_dir: str,
    *,
    service_areas: str | None = None,
    irrigated_areas: str | None = None,
    counties: str,
    rules: Rules,
) -> DataFrame:
    """Publish a county report and a map for each dataset.

    Args:
        datasets: Input path by dataset name: raw plant files for te, annual and monthly service area CSV records
            for ps_wd and ps_cu respectively, and CSV matrices for ir_wd_tot and ir_cu.
        service_areas: A shapefile, directory or glob pattern for the service-area-to-county crosswalk layers.
            Required only for ps_wd and ps_cu.
        irrigated_areas: Path to the watershed-to-county CSV crosswalk. Required only for the irrigation datasets.
        counties: Path to the county boundaries.
    """
    supply_paths = _drop_unset_paths(
        wsa_annual=datasets.get(SUPPLY_WITHDRAWAL),
        wsa_monthly=datasets.get(SUPPLY_CONSUMPTION),
    )
    tables = TableCatalog(
        spark,
        None,
        paths=supply_paths
        | _drop_unset_paths(counties=counties, huc_county=irrigated_areas),
        matrices={
            dataset: path
            for dataset, path in datasets.items()
            if dataset in IRRIGATION_DATASETS
        },
        deliveries=_drop_unset_paths(
            plant_annual=datasets.get(THERMOELECTRIC), wsa_county=service_areas
        ),
    )
    return read_county_cells(
        spark,
        output_dir,
        run_county_batch(tables, output_dir, list(datasets), rules=rules),
        rules,
    )


def _drop_unset_paths(**paths: str | None) -> dict[str, str]:
    return {table: path for table, path in paths.items() if path is not None}
