"""Batches that can be stopped and resumed.

A ledger in the output directory records which datasets are published. An entry is committed only after the
dataset's report and map are both complete. Readers treat the ledger as the source of truth, so uncommitted
files from an interrupted run never count as published. The next run overwrites them and skips committed datasets.

A dataset that had nothing to publish is also committed, without a header, so that a resumed run does not read it
again. Once its input is fixed, publish it in a run that does not resume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from aquatally.execution import nested_literal
from aquatally.plans.reports.state import rates_report
from aquatally.sinks.reports import Headers, publish, read_report_cells
from aquatally.sources.tables import Tables
from aquatally.storage import list_names, read_marker, write_marker

DATASETS_PER_COMMIT = 8


@dataclass(frozen=True)
class RunLedger:
    """Commit log of the runs started in an output directory and the datasets they completed."""

    spark: SparkSession
    output_dir: str

    def start_run(self, settings: str) -> int:
        """Record the start of a run and return its 1-based run number.

        Raises ValueError if earlier runs used different ``settings``, since their reports would be inconsistent.
        """
        runs_dir = f"{self.output_dir}/ledger/runs"
        run_files = list_names(self.spark, runs_dir)
        if (
            run_files
            and (
                previous_settings := read_marker(
                    self.spark, f"{runs_dir}/{run_files[0]}"
                )["settings"]
            )
            != settings
        ):
            raise ValueError(
                f"The batch in {self.output_dir} was started with {previous_settings!r}, not {settings!r}"
            )
        run_no = len(run_files) + 1
        write_marker(
            self.spark, f"{runs_dir}/{run_no:06d}.json", {"settings": settings}
        )
        return run_no

    def record(self, run_no: int, datasets: Sequence[str], headers: Headers) -> None:
        """Mark datasets as completed in a single commit. Those in ``headers`` were published."""
        done_dir = f"{self.output_dir}/ledger/done"
        entry = {
            dataset: {"run_no": run_no, "header": headers.get(dataset)}
            for dataset in datasets
        }
        write_marker(
            self.spark,
            f"{done_dir}/{len(list_names(self.spark, done_dir)) + 1:06d}.json",
            entry,
        )

    def done(self) -> dict[str, dict]:
        """Return the run_no and header of every completed dataset."""
        done_dir = f"{self.output_dir}/ledger/done"
        entries = (
            read_marker(self.spark, f"{done_dir}/{name}")
            for name in list_names(self.spark, done_dir)
        )
        return {
            dataset: metadata
            for entry in entries
            for dataset, metadata in entry.items()
        }

    def published(self) -> dict[str, dict]:
        """Return the entries of ``done``, excluding datasets that had nothing to publish."""
        return {
            dataset: metadata
            for dataset, metadata in self.done().items()
            if metadata["header"]
        }


def resume_batch(
    ledger: RunLedger,
    datasets: Sequence[str],
    publish_datasets: Callable[[list[str]], Headers],
    settings: str = "",
    datasets_per_commit: int = DATASETS_PER_COMMIT,
) -> list[str]:
    """Publish the ``datasets`` not yet in the ledger, and return the names of the newly published ones.

    ``publish_datasets`` writes the given datasets to the ledger's output directory. Datasets in the same commit
    share input scans; smaller commits lose less work when a run is interrupted.
    """
    run_no = ledger.start_run(settings)
    pending = sorted(set(datasets) - set(ledger.done()))
    published: list[str] = []
    for start in range(0, len(pending), datasets_per_commit):
        chunk = pending[start : start + datasets_per_commit]
        headers = publish_datasets(chunk)
        ledger.record(run_no, chunk, headers)
        published += sorted(headers)
    return published


def resume_rate_reports(
    tables: Tables, ledger: RunLedger, datasets: Sequence[str]
) -> list[str]:
    """Run ``resume_batch`` for the state reports of matrix datasets."""
    return resume_batch(
        ledger,
        datasets,
        lambda chunk: publish(rates_report(tables, chunk), ledger.output_dir).headers,
    )


def summarize_published_datasets(
    ledger: RunLedger, region_columns: Sequence[str]
) -> DataFrame:
    """Return each published dataset's run number, report and map row counts, year count and total mgd."""
    spark = ledger.spark
    output_dir = ledger.output_dir
    published = ledger.published()
    headers = {
        dataset: tuple(metadata["header"]) for dataset, metadata in published.items()
    }
    run_numbers = nested_literal(
        {dataset: metadata["run_no"] for dataset, metadata in published.items()},
        "map<string, int>",
    )
    reports = read_report_cells(spark, output_dir, headers, region_columns).groupBy(
        "dataset"
    )
    maps = spark.read.schema("dataset string").load(
        f"{output_dir}/maps" if published else [], "parquet"
    )
    return (
        reports.agg(
            expr("bigint(max(row_no)) AS report_rows"),
            expr(
                "int(count(DISTINCT label) FILTER (WHERE mgd IS NOT NULL)) AS year_count"
            ),
            F.sum("mgd").alias("total_mgd"),
        )
        .join(
            maps.fillna("").groupBy("dataset").agg(count("*").alias("map_rows")),
            "dataset",
        )
        .withColumn("run_no", run_numbers[col("dataset")])
        .select(
            "dataset", "run_no", "report_rows", "map_rows", "year_count", "total_mgd"
        )
    )
