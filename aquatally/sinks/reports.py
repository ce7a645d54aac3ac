"""Publish reports. The output directory contains the following for each dataset::

reports/dataset=NAME/    one CSV file: a row per region, a column per covered year
maps/dataset=NAME/       Parquet: every region's geometry and crs with the report's columns
rejected/dataset=NAME/   Parquet: rejected input, with the rejection reason
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    try_element_at,
)

from aquatally.execution import collect_bounded, materialize, run_concurrently
from aquatally.operators.columns import require_columns
from aquatally.operators.joins import attach_geometry
from aquatally.operators.reshape import pivot_years
from aquatally.sinks.files import (
    dataset_partition_path,
    read_csv,
    write_csv,
    write_rejected,
    write_table,
)
from aquatally.storage import exists, list_names, new_temp_path

Headers = dict[str, tuple[str, ...]]


@dataclass(frozen=True)
class ReportLayout:
    """A report's row keys, column labels and boundary join settings.

    Attributes:
        regions: The columns that identify a row within a dataset, in sort order.
        labels: The year column name template for each measure, such as ``"wdmgd{}"``.
        years: The years to pivot into columns.
        boundaries: The region boundaries, with geometry and crs columns.
        match_on: The join keys between boundaries and report rows.
    """

    regions: Sequence[str]
    labels: Mapping[str, str]
    years: Sequence[int]
    boundaries: DataFrame
    match_on: Sequence[str]

    def __post_init__(self) -> None:
        require_columns(
            self.boundaries, [*self.match_on, "geometry", "crs"], "The boundary layer"
        )

    def year_columns(self, years: Sequence[int]) -> list[str]:
        """Return the column names for the given years, grouped by measure."""
        return [
            template.format(year) for template in self.labels.values() for year in years
        ]


@dataclass(frozen=True)
class Report:
    """The annual totals of one or more datasets, ready to be published.

    Attributes:
        totals: One row per dataset, region and year.
        layout: The output layout for the totals.
        datasets: Datasets that are published even if they have no rows.
        attempted: Datasets that were read or requested, and are published only if they have rows.
        withheld: Datasets excluded from publishing, even if they have totals.
        rejected: Rejected input, with at least the dataset and reason columns.
    """

    totals: DataFrame
    layout: ReportLayout
    datasets: Sequence[str] = ()
    attempted: Sequence[str] = ()
    withheld: Sequence[str] = ()
    rejected: DataFrame | None = None

    @classmethod
    def of_dataset(
        cls, dataset: str, totals: DataFrame, layout: ReportLayout, rejected: DataFrame
    ) -> Self:
        """Build a single-dataset report, adding the dataset column to the totals and rejected rows."""
        dataset_col = {"dataset": lit(dataset)}
        return cls(
            totals.withColumns(dataset_col),
            layout,
            [dataset],
            rejected=rejected.withColumns(dataset_col),
        )

    @cached_property
    def table(self) -> DataFrame:
        """The pivoted totals: one row per dataset and region, with a column per measure and year."""
        return pivot_years(
            self.totals,
            ["dataset", *self.layout.regions],
            self.layout.labels,
            self.layout.years,
        )

    @cached_property
    def headers(self) -> Headers:
        """The CSV header of each dataset to publish, limited to the years that the dataset covers."""
        years_by_dataset = defaultdict(list, {dataset: [] for dataset in self.datasets})
        for dataset, year in sorted(
            collect_bounded(self.totals.select("dataset", "year").distinct())
        ):
            years_by_dataset[dataset].append(year)
        return {
            dataset: (*self.layout.regions, *self.layout.year_columns(years))
            for dataset, years in years_by_dataset.items()
            if dataset not in self.withheld
        }

    @property
    def unpublished(self) -> list[str]:
        """The attempted or withheld datasets that have no output to publish."""
        return sorted({*self.attempted, *self.withheld} - set(self.headers))

    def map_of(self, datasets: Sequence[str]) -> DataFrame:
        """Return one row per boundary and dataset, joined with the report's columns."""
        return attach_geometry(
            self.table, self.layout.boundaries, self.layout.match_on, datasets
        )

    def stored(self) -> Self:
        """Return a copy of the report with its totals and table materialized and its headers cached."""
        materialized = replace(self, totals=materialize(self.totals))
        table, _ = run_concurrently(
            self.totals.sparkSession,
            [partial(materialize, materialized.table), lambda: materialized.headers],
        )
        vars(materialized)["table"] = table
        return materialized


def publish(report: Report, output_dir: str | None = None) -> Report:
    """Overwrite the CSV files and maps of a report's datasets, leaving other datasets untouched.

    For datasets that are now unpublished, output from a previous or interrupted run is emptied so that stale values
    are not mistaken for current ones. The totals and pivoted table are computed once for all files, and the returned
    report reads them from storage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    spark = report.totals.sparkSession
    output_dir = output_dir or new_temp_path(spark, "reports")
    rejected_dir = f"{output_dir}/rejected"
    previous_rejected_files = _list_files_by_folder(spark, rejected_dir)
    writes = [partial(_write_reports_and_maps, report, output_dir)]
    if report.rejected is not None:
        writes.append(
            partial(write_rejected, report.rejected, rejected_dir, ["dataset"])
        )
    materialized, *_ = run_concurrently(spark, writes)
    # Clear stale rejections: a dataset whose partition was not overwritten no longer has rejected input.
    for folder in (
        dataset_partition_path(rejected_dir, dataset)
        for dataset in (*materialized.headers, *materialized.unpublished)
    ):
        if (
            folder in previous_rejected_files
            and list_names(spark, folder) == previous_rejected_files[folder]
        ):
            write_table(spark.range(0).select(lit("").alias("reason")), folder)
    return materialized


def read_report_cells(
    spark: SparkSession, output_dir: str, headers: Headers, region_cols: Sequence[str]
) -> DataFrame:
    """Read and unpivot the published CSV files of the datasets in ``headers``, using each file's own header.

    Returns dataset, row_no (1-based, excluding the header), ``region_cols`` (null if missing from a
    file), label and mgd. Each window partition covers one file, which has a row per region.
    """
    columns = [
        f"c{index}" for index in range(max(map(len, headers.values()), default=1))
    ]
    file_window = Window.partitionBy("dataset").orderBy("serial")
    schema = ", ".join(f"{name} string" for name in (*columns, "dataset"))
    rows_df = (
        read_csv(
            spark, f"{output_dir}/reports" if headers else [], schema, header=False
        )
        .fillna("", ["dataset"])
        .filter(col("dataset").isin(list(headers)))
        .select(
            "dataset",
            monotonically_increasing_id().alias("serial"),
            array(*columns).alias("cells"),
        )
        .withColumns(
            {
                "row_no": row_number().over(file_window) - 1,
                "header": first("cells").over(file_window),
            }
        )
        .filter("row_no > 0")
        .withColumn(
            "row",
            expr(
                "map_from_entries(filter(arrays_zip(header, cells), c -> c.header <> ''))"
            ),
        )
    )
    return (
        rows_df.select(
            "dataset",
            "row_no",
            *(try_element_at("row", lit(name)).alias(name) for name in region_cols),
            explode_outer("row").alias("label", "mgd"),
        )
        .filter(~col("label").isin(list(region_cols)))
        .withColumn("mgd", col("mgd").try_cast("double"))
    )


def _write_reports_and_maps(report: Report, output_dir: str) -> Report:
    materialized = report.stored()
    maps = materialized.map_of(list(materialized.headers))
    write_maps = partial(
        write_table, maps, f"{output_dir}/maps", ["dataset"], keep_others=True
    )
    writes = [
        write_maps,
        *_plan_csv_writes(materialized, f"{output_dir}/reports"),
        *_plan_retraction_writes(materialized, output_dir),
    ]
    run_concurrently(maps.sparkSession, writes)
    return materialized


def _plan_retraction_writes(
    report: Report, output_dir: str
) -> Iterator[Callable[[], None]]:
    """Yield writes that replace unpublished datasets' existing output with a header-only CSV and an empty map."""
    spark = report.totals.sparkSession
    region_cols = report.layout.regions
    for dataset in report.unpublished:
        if exists(
            spark, folder := dataset_partition_path(f"{output_dir}/reports", dataset)
        ):
            yield partial(
                write_csv,
                report.table.select(*region_cols).limit(0),
                folder,
                region_cols,
            )
        if exists(
            spark, folder := dataset_partition_path(f"{output_dir}/maps", dataset)
        ):
            yield partial(write_table, report.map_of([]).drop("dataset"), folder)


def _plan_csv_writes(report: Report, path: str) -> Iterator[Callable[[], None]]:
    """Yield one write per group of datasets sharing a header, and a header-only write for each empty dataset."""
    region_cols = report.layout.regions
    datasets_by_header = defaultdict(list)
    for dataset, header in report.headers.items():
        if len(header) > len(region_cols):
            datasets_by_header[header].append(dataset)
        else:
            empty_df = report.table.select(*header).limit(0)
            yield partial(
                write_csv, empty_df, dataset_partition_path(path, dataset), region_cols
            )
    for header, datasets in datasets_by_header.items():
        group_df = report.table.filter(col("dataset").isin(datasets)).select(
            "dataset", *header
        )
        yield partial(write_csv, group_df, path, region_cols, ["dataset"])


def _list_files_by_folder(spark: SparkSession, path: str) -> dict[str, list[str]]:
    return {
        f"{path}/{name}": list_names(spark, f"{path}/{name}")
        for name in list_names(spark, path)
    }
