"""Jobs that clean, validate and profile a backlog before it is loaded."""

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.file_names import batch_date
from tillhouse.functions.values import normalize_uuid, parse_amount, parse_event_time
from tillhouse.operators import deliveries, quality, sketches, validation
from tillhouse.operators.aggregates import sale_day
from tillhouse.plans.workspace import EXPORT_CLOCK, output_folder
from tillhouse.sources.datasets import read_sales_backlog, read_table
from tillhouse.sources.folders import Location, escape_glob
from tillhouse.sources.scratch import materialize
from tillhouse.tables import (
    BATCH_LOG,
    INBOX_FILES,
    RAW_SALES,
    RAW_STORES,
    SALES_FIELDS,
    STORE_FIELDS,
)


def clean_amounts(spark: SparkSession, tables: Location) -> DataFrame:
    """Parse raw amounts as decimals with a scale of 2, returning null for invalid values."""
    raw_df = read_table(spark, tables, RAW_SALES)
    return raw_df.select("arrival_no", parse_amount(F.col("amount")).alias("amount"))


def normalize_uuid_keys(spark: SparkSession, tables: Location) -> DataFrame:
    """Normalize raw store and transaction keys to the canonical UUID format used in the tables."""
    key_cols = [
        normalize_uuid(F.col(name)).alias(name)
        for name in ("store_token", "transaction_id")
    ]
    return read_table(spark, tables, RAW_SALES).select("arrival_no", *key_cols)


def parse_event_times(spark: SparkSession, tables: Location) -> DataFrame:
    """Parse raw event times as timestamps without a time zone and derive the transaction date."""
    event_time = parse_event_time(F.col("transaction_time")).alias("transaction_time")
    parsed_df = read_table(spark, tables, RAW_SALES).select("arrival_no", event_time)
    return parsed_df.withColumn("transaction_date", sale_day())


def derive_batch_dates(
    spark: SparkSession, tables: Location, now: date = EXPORT_CLOCK
) -> DataFrame:
    """Derive each delivery's batch date, flagging those that fall back to the run date."""
    return quality.check_batch_dates(read_table(spark, tables, RAW_SALES), now)


def validate_sales_rows(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    now: date = EXPORT_CLOCK,
) -> DataFrame:
    """Write valid sales rows, quarantine the rest and return each row's validation result."""
    raw_df = read_sales_backlog(spark, tables).withColumn(
        "original", F.struct(*SALES_FIELDS)
    )
    validated_df = _write_accepted_and_quarantined(
        validation.validate_sales(raw_df, now), output
    )
    return validated_df.select(
        "arrival_no", "batch_date", "reject_reason", *SALES_FIELDS
    )


def validate_store_rows(
    spark: SparkSession, tables: Location, output: Location | None = None
) -> DataFrame:
    """Write valid store rows, quarantine the rest and return each row's validation result."""
    raw_df = read_table(spark, tables, RAW_STORES).withColumn(
        "original", F.struct(*STORE_FIELDS)
    )
    validated_df = _write_accepted_and_quarantined(
        validation.validate_stores(raw_df), output
    )
    return validated_df.select("arrival_no", "reject_reason", *STORE_FIELDS)


def _write_accepted_and_quarantined(
    validated_df: DataFrame, output: Location | None
) -> DataFrame:
    """Write the rows to a new ``run-<time>-<id>`` subfolder in one pass and read them back.

    The ``verdict=accepted`` partition holds the typed rows, and ``verdict=quarantined`` holds the
    rejected rows with their raw values in ``original``.
    """
    spark = validated_df.sparkSession
    is_accepted = validation.is_accepted()
    run_id = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    path = output_folder(spark, output).child(run_id)
    output_df = validated_df.withColumn(
        "original", F.when(~is_accepted, F.col("original"))
    )
    verdict = F.when(is_accepted, "accepted").otherwise("quarantined")
    output_df.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(path)
    return spark.read.schema(output_df.schema).parquet(escape_glob(path))


def count_rule_violations(
    spark: SparkSession, tables: Location, now: date = EXPORT_CLOCK
) -> DataFrame:
    """Count rows failing each column's rule, and rows failing only that rule, per batch date."""
    raw_df = read_sales_backlog(spark, tables)
    dated_df = raw_df.withColumn("batch_date", batch_date(F.col("file_name"), now))
    return quality.rule_violations(dated_df, validation.SALES_RULES, per="batch_date")


def count_delivery_rows(spark: SparkSession, tables: Location) -> DataFrame:
    """Count rows per delivery, including redeliveries, which the batch log omits."""
    return deliveries.summarize_deliveries(
        read_sales_backlog(spark, tables), read_table(spark, tables, BATCH_LOG)
    )


def diff_redelivered_files(spark: SparkSession, tables: Location) -> DataFrame:
    """Diff each redelivered sales file against the previous delivery with the same name."""
    return deliveries.diff_redeliveries(
        read_table(spark, tables, RAW_SALES), materialize
    )


def audit_header_layouts(spark: SparkSession, tables: Location) -> DataFrame:
    """Report schema drift in the inbox: distinct headers with their missing and extra columns."""
    return quality.profile_headers(read_table(spark, tables, INBOX_FILES))


def approx_raw_profile(spark: SparkSession, tables: Location) -> DataFrame:
    """Profile sales fields per delivery day: missing values, max length, estimated cardinality."""
    return sketches.profile_fields(read_table(spark, tables, RAW_SALES), SALES_FIELDS)


def approx_heavy_stores(spark: SparkSession, tables: Location) -> DataFrame:
    """Find stores that account for at least 0.5% of the backlog, with estimated row counts."""
    return sketches.find_heavy_hitter_stores(read_table(spark, tables, RAW_SALES))
