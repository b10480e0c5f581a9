"""Data quality checks on deliveries before they are loaded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_fields
from tillhouse.functions.file_names import (
    SALES,
    STORES,
    batch_date,
    classify_file,
    extract_file_date,
)
from tillhouse.functions.values import is_missing
from tillhouse.operators.validation import Rule, apply_rules
from tillhouse.tables import SALES_FIELDS, STORE_FIELDS


def rule_violations(df: DataFrame, rules: Sequence[Rule], per: str) -> DataFrame:
    """Count each rule's violations per group, and the rows that fail only that rule."""
    failure_flags = {rule.column: F.col(f"broken_{rule.column}") for rule in rules}
    is_sole_failure = sum(flag.cast("int") for flag in failure_flags.values()) == 1
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(is_missing(F.col(name))).alias("missing_rows"),
            F.count_if(flag).alias("failing_rows"),
            F.count_if(flag & F.col("is_sole")).alias("sole_failures"),
        )
        for name, flag in failure_flags.items()
    ]
    validated = apply_rules(df, rules).withColumn("is_sole", is_sole_failure)
    return (
        validated.groupBy(per)
        .agg(F.array(metrics).alias("rules"))
        .select(per, F.inline("rules"))
    )


def profile_headers(files: DataFrame) -> DataFrame:
    """List the distinct headers of store and sales files, with their missing and extra columns."""
    header = csv_fields.strip_line_ending(csv_fields.strip_bom(F.col("header_line")))
    parsed_headers = (
        files.select(
            "file_name",
            classify_file(F.col("file_name")).alias("kind"),
            header.alias("line"),
        )
        .filter(F.col("kind").isin(STORES, SALES) & ~csv_fields.is_blank(F.col("line")))
        .withColumn("names", csv_fields.parse_header(F.col("line")))
    )
    names = F.col("names")
    required = F.when(F.col("kind") == STORES, F.lit(list(STORE_FIELDS))).otherwise(
        F.lit(list(SALES_FIELDS))
    )
    missing = F.array_except(required, names)
    extra = F.filter(
        names,
        lambda name, index: (
            ~F.array_contains(required, name) | (F.array_position(names, name) <= index)
        ),
    )
    return parsed_headers.groupBy("kind", F.array_join(names, ",").alias("layout")).agg(
        F.min_by(F.array_join(missing, ","), "file_name").alias("missing_columns"),
        F.min_by(F.array_join(extra, ","), "file_name").alias("extra_columns"),
        F.count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def check_batch_dates(raw_sales: DataFrame, run_date: date) -> DataFrame:
    """Report each delivery's batch date and the number of days from that date to its arrival.

    A file name without a valid date falls back to ``run_date``, which can be weeks after
    the delivery; ``from_name`` is then false.
    """
    file_name = F.col("file_name")
    counts = raw_sales.groupBy("file_name", "delivered_at").agg(
        F.count("*").alias("total_rows")
    )
    delay_days = F.datediff(F.col("delivered_at").cast("date"), "batch_date").cast(
        "bigint"
    )
    return counts.withColumn("batch_date", batch_date(file_name, run_date)).select(
        "file_name",
        "delivered_at",
        "batch_date",
        extract_file_date(file_name).isNotNull().alias("from_name"),
        delay_days.alias("days_after_batch"),
        "total_rows",
    )
