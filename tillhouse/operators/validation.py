"""Rule-based validation and cleaning of incoming rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import values
from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.functions.file_names import batch_date


@dataclass(frozen=True)
class Rule:
    """A column's cleaning function and a rejection predicate over its raw and cleaned values."""

    column: str
    clean: Callable[[Column], Column]
    is_broken: Callable[[Column, Column], Column]


def required(column: str, parse: Callable[[Column], Column]) -> Rule:
    """Build a rule for a value that must be present and parseable."""
    return Rule(column, parse, lambda _, cleaned: cleaned.isNull())


def optional_text(column: str, max_length: int) -> Rule:
    """Build a rule for optional text of at most ``max_length`` characters."""
    return Rule(
        column,
        lambda text: values.trim_to_length(text, max_length),
        lambda text, _: ~values.is_within_length(text, max_length),
    )


# Order matters: the first failing rule determines a row's reject reason.
SALES_RULES = (
    required("amount", values.parse_amount),
    required("store_token", values.normalize_uuid),
    required("transaction_id", values.normalize_uuid),
    optional_text("receipt_token", 50),
    required("transaction_time", values.parse_event_time),
    optional_text("user_role", 50),
)
STORE_RULES = (
    optional_text("store_group", 50),
    required("store_token", values.normalize_uuid),
    optional_text("store_name", 255),
)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``clean_<column>`` and ``broken_<column>`` for every rule."""
    cleaned_cols, violation_cols = _rule_columns(
        df.sparkSession.sparkContext, tuple(rules)
    )
    return df.withColumns(cleaned_cols).withColumns(violation_cols)


@lru_cache(maxsize=8)
def _rule_columns(_: SparkContext, rules: tuple[Rule, ...]) -> tuple[dict, dict]:
    """Build the rule expressions. Cached per application, as this takes hundreds of JVM calls."""
    cleaned_cols, violation_cols = {}, {}
    for rule in rules:
        raw_value = F.col(rule.column)
        clean_name = f"clean_{rule.column}"
        cleaned_cols[clean_name] = rule.clean(raw_value)
        violation_cols[f"broken_{rule.column}"] = rule.is_broken(
            raw_value, F.col(clean_name)
        )
    return cleaned_cols, violation_cols


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Clean the columns covered by ``rules`` and add ``reject_reason``, the first failing column.

    Accepted rows have a null reason. In rejected rows, all validated columns are set to null.
    """
    rule_cols = [rule.column for rule in rules]
    reject_reason = F.coalesce(
        *(F.when(F.col(f"broken_{name}"), name) for name in rule_cols)
    )
    validated = apply_rules(df, rules).withColumn("reject_reason", reject_reason)
    is_valid = is_accepted()
    cleaned_cols = [
        F.when(is_valid, F.col(f"clean_{name}")).alias(name) for name in rule_cols
    ]
    passthrough_cols = [name for name in df.columns if name not in rule_cols]
    return validated.select(
        *passthrough_cols, with_pushdown_barrier(*cleaned_cols, "reject_reason")
    )


def validate_sales(df: DataFrame, today: date) -> DataFrame:
    """Validate sales rows and add a ``batch_date`` derived from ``file_name``."""
    with_batch_date = df.withColumn("batch_date", batch_date(F.col("file_name"), today))
    return validate(with_batch_date, SALES_RULES)


def validate_stores(df: DataFrame) -> DataFrame:
    """Validate store rows against `STORE_RULES`."""
    return validate(df, STORE_RULES)


def is_accepted() -> Column:
    """Return a predicate for rows that passed validation."""
    return F.col("reject_reason").isNull()


def fails_strict_load() -> Column:
    """Return a predicate for validated rows that block their entire file in a strict load.

    Unparseable amounts are routine, and a missing header column will not be fixed by retrying
    later. Any other failure, such as an invalid key or timestamp, suggests a corrupt file.
    """
    return ~F.col("reject_reason").isin("amount", "missing_column")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without ``reject_reason``."""
    return validated.filter(is_accepted()).drop("reject_reason")
