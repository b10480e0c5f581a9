"""Column expressions that extract metadata from file names. All matching is case-sensitive."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import clock

STORES = "stores"
SALES = "sales"
OTHER = "other"
UNLISTED = "unlisted"

# Matches any name; capture groups are empty unless the second "_"-separated token is eight digits.
_FILE_DATE_PATTERN = r"(?s)\A(?:[^_]*+_(?!0000)(\d{4})(\d\d)(\d\d)(?:_|\z))?.*+"


def classify_file(file_name: Column) -> Column:
    """Classify a file by its path relative to the inbox.

    Only ``.csv`` files directly in the inbox are deliveries; the rest are ``unlisted``. ``stores``
    takes precedence over ``sales`` if a name contains both, and a name with neither is ``other``.
    """
    return (
        F.when(file_name.contains("/") | ~file_name.endswith(".csv"), UNLISTED)
        .when(file_name.contains(STORES), STORES)
        .when(file_name.contains(SALES), SALES)
        .otherwise(OTHER)
    )


def extract_file_date(file_name: Column) -> Column:
    """Parse the second token of a name like ``sales_20251128_v2.csv`` as a date, or return null."""
    iso_date = F.regexp_replace(
        F.replace(file_name, F.lit(".csv")), _FILE_DATE_PATTERN, "$1-$2-$3"
    )
    return iso_date.try_cast("date")


def batch_date(file_name: Column, run_date: date) -> Column:
    """Return the batch date from a sales file's name, falling back to the run date."""
    return F.coalesce(extract_file_date(file_name), clock.day(run_date))


def decode_file_path(uri: Column) -> Column:
    """Decode a percent-encoded ``_metadata.file_path`` to match paths from directory listings."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
