"""Publish the three reports as CSV files."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators import reports
from tillhouse.operators.joins import join_null_safe, union_by_name
from tillhouse.plans.summaries import DAILY_SALES, TOP_STORES
from tillhouse.plans.workspace import EXPORT_CLOCK, output_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import Dataset
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.report_files import read_report_records, write_report
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Snapshot
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES

log = logging.getLogger(__name__)

type Tables = Snapshot | Dataset


@dataclass(frozen=True)
class Report:
    """A report definition. Output is sorted by date descending, then by ``then_by``."""

    name: str
    build: Callable[[Tables, date], DataFrame]
    date_column: str
    then_by: tuple[str, ...] = ()

    def order(self) -> list[Column]:
        return [F.desc_nulls_first(self.date_column), *map(F.col, self.then_by)]


class PublishResult(NamedTuple):
    """The DataFrames of written reports, and error messages for failed ones by report name."""

    written: dict[Report, DataFrame]
    failures: dict[str, str]


class PublishError(Exception):
    """Raised when one or more reports fail to publish. The rest are still written."""

    def __init__(self, failures: dict[str, str]):
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in failures.items())
        )
        self.failures = failures


def current_batches(tables: Tables, today: date) -> DataFrame:
    """Build the load quality report from the batch log."""
    return reports.build_batches_report(tables.read(BATCH_LOG), today)


def current_daily_sales(tables: Tables, today: date) -> DataFrame:
    """Build the daily sales report, using the summary table if it exists."""
    if tables.has(DAILY_SALES):
        return reports.build_daily_sales_report(tables.read(DAILY_SALES), today)
    return reports.build_daily_sales_report(
        reports.compute_all_daily_metrics(tables.read(FACT_SALES)), today
    )


def current_top_stores(tables: Tables, today: date) -> DataFrame:
    """Build the top stores report, using the summary table if it exists."""
    if tables.has(TOP_STORES):
        return reports.with_snapshot_date(tables.read(TOP_STORES), today)
    return reports.build_top_stores_report(
        tables.read(FACT_SALES), tables.read(DIM_STORES), today
    )


BATCHES_REPORT = Report(
    "output_1_batches",
    build=current_batches,
    date_column="batch_date",
)
DAILY_SALES_REPORT = Report(
    "output_2_daily_sales",
    build=current_daily_sales,
    date_column="transaction_date",
)
TOP_STORES_REPORT = Report(
    "output_3_top_stores",
    build=current_top_stores,
    date_column="t_date",
    then_by=("rnk", "store_token"),
)
REPORTS = (BATCHES_REPORT, DAILY_SALES_REPORT, TOP_STORES_REPORT)


def publish_reports(
    tables: Tables,
    output: Folder,
    today: date,
    selected_reports: Sequence[Report] = REPORTS,
) -> PublishResult:
    """Write the reports concurrently.

    A failed report leaves its previous file in place and does not stop the others.
    """
    result = PublishResult({}, {})

    def publish(report: Report) -> None:
        try:
            result.written[report] = _write(report, tables, output, today)
        except Exception as error:
            log.exception("cannot write %s", report.name)
            result.failures[report.name] = str(error) or type(error).__name__

    run_concurrently(
        tables.spark, *(partial(publish, report) for report in selected_reports)
    )
    return result


def union_published_reports(report_dfs: Mapping[Report, DataFrame]) -> DataFrame:
    """Union the published reports, adding the ``report`` name and a per-report ``row_no``."""
    combined_df = union_by_name(
        _with_row_numbers(report, report_dfs[report])
        for report in REPORTS
        if report in report_dfs
    )
    return combined_df.select(
        "report", "row_no", *combined_df.drop("report", "row_no").columns
    )


def _with_row_numbers(report: Report, df: DataFrame) -> DataFrame:
    """Number rows within each date, then offset them by the row count of all later dates."""
    date_column = report.date_column
    order = report.order()
    offset = F.sum("count").over(
        Window.partitionBy("report").orderBy(order[0])
    ) - F.col("count")
    date_counts_df = (
        df.groupBy(date_column).count().withColumn("report", F.lit(report.name))
    )
    row_no_in_date = F.row_number().over(
        Window.partitionBy(date_column).orderBy(*order)
    )
    return (
        join_null_safe(df, date_counts_df.withColumn("newer", offset), [date_column])
        .select(
            "report", (F.col("newer") + row_no_in_date).alias("row_no"), *df.columns
        )
        .withColumnRenamed(date_column, "report_date")
    )


def _write(report: Report, tables: Tables, output: Folder, today: date) -> DataFrame:
    report_df = materialize(report.build(tables, today))
    write_report(report_df, report.order(), output, report.name)
    return report_df


def _publish_one(
    spark: SparkSession,
    tables: Location,
    report: Report,
    output: Location | None,
    today: date,
) -> DataFrame:
    return _write(report, Dataset(spark, tables), output_folder(spark, output), today)


def report_batches(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    now: date = EXPORT_CLOCK,
) -> DataFrame:
    """Write and return processed, valid and ignored row counts for the latest 40 batch dates."""
    return _publish_one(spark, tables, BATCHES_REPORT, output, now)


def report_daily_sales(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    now: date = EXPORT_CLOCK,
) -> DataFrame:
    """Write and return active stores and total, average and MTD sales for the latest 40 days."""
    return _publish_one(spark, tables, DAILY_SALES_REPORT, output, now)


def report_top_stores(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    now: date = EXPORT_CLOCK,
) -> DataFrame:
    """Write and return the stores with the five highest totals per day, including ties."""
    return _publish_one(spark, tables, TOP_STORES_REPORT, output, now)


def export_reports(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    now: date = EXPORT_CLOCK,
) -> DataFrame:
    """Write all three reports and return their CSV records as text.

    Attempts every report, then raises `PublishError` if any failed.
    """
    folder = output_folder(spark, output)
    if failures := publish_reports(Dataset(spark, tables), folder, now).failures:
        raise PublishError(failures)
    return read_report_records(folder, [report.name for report in REPORTS])
