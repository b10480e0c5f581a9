"""Read and write reports as single CSV files that spreadsheets and other tools can open."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.csv_records import read_records
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import ScratchFolder

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def write_report(
    df: DataFrame, order: Sequence[Column], output_dir: Folder, name: str
) -> None:
    """Write ``<name>.csv`` with a header, replacing the previous file once the write completes.

    The rows are computed in parallel; only the final result is shuffled to one partition to
    produce a single file.
    """
    with ScratchFolder(df.sparkSession, parent=output_dir) as staging:
        sorted_df = df.repartition(1).sortWithinPartitions(*order)
        sorted_df.write.option("maxRecordsPerFile", 0).csv(
            staging.child(name),
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            compression="none",
            **_CSV_OPTIONS,
        )
        (part_file,) = [
            file for file in staging.files(name) if file.file_name.startswith("part-")
        ]
        output_dir.publish(part_file.path, f"{name}.csv")


def read_report_records(output_dir: Folder, names: Sequence[str]) -> DataFrame:
    """Read report files as raw records: ``report``, zero-based ``record_no`` and ``record_text``."""
    file_names = {f"{name}.csv" for name in names}
    files = [file for file in output_dir.files() if file.file_name in file_names]
    records_df = read_records(
        files, ScratchFolder(output_dir.spark), multiline=True, keep_returns=True
    )
    return records_df.select(
        F.regexp_extract("source", r"([^/]+)\.csv$", 1).alias("report"),
        F.col("row_no").alias("record_no"),
        "record_text",
    )
