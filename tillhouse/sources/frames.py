"""Create typed DataFrames from Parquet files and small Python collections."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.folders import escape_glob
from tillhouse.tables import Table

# Hex-encoded keys make up most of a sales row, and Snappy cannot compress them.
PARQUET_CODEC = "zstd"


def read_parquet(spark: SparkSession, table: Table, paths: Iterable[str]) -> DataFrame:
    """Read Parquet files with the table's schema, or return an empty DataFrame if given no paths."""
    if escaped_paths := [escape_glob(path) for path in paths]:
        return spark.read.schema(table.schema).parquet(*escaped_paths)
    null_columns = [
        F.lit(None).cast(type_).alias(name) for name, type_ in table.columns.items()
    ]
    return spark.range(0).limit(0).select(*null_columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded collection on the driver, such as a file listing.

    Converting through Arrow gives Spark a relation of known size and starts no Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
