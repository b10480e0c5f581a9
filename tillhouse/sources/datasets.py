"""Read job input tables from a folder of exports or a live warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Location
from tillhouse.sources.frames import read_parquet
from tillhouse.sources.warehouse import UNPARTITIONED, Folders, Warehouse
from tillhouse.tables import RAW_SALES, Table


class Dataset:
    """A folder that holds each table as a Parquet file or folder named ``<name>.parquet``.

    If the folder is a warehouse, tables in its latest snapshot take precedence.
    """

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        warehouse = Warehouse(spark, folder)
        self._folder = warehouse.root
        self._snapshot = warehouse.snapshot()

    def has(self, table: Table) -> bool:
        return self._is_stored(table) or self._folder.exists(_export_name(table))

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table, self.folders_of(table).values())

    def folders_of(self, table: Table) -> Folders:
        if self._is_stored(table):
            return self._snapshot.folders_of(table)
        if not self.has(table):
            raise FileNotFoundError(self._folder.child(_export_name(table)))
        return {UNPARTITIONED: self._folder.child(_export_name(table))}

    def _is_stored(self, table: Table) -> bool:
        return self._snapshot.version > 0 and self._snapshot.has(table)


def read_table(spark: SparkSession, folder: Location, table: Table) -> DataFrame:
    """Read one table of a `Dataset`."""
    return Dataset(spark, folder).read(table)


def read_tables(
    spark: SparkSession, folder: Location, *tables: Table
) -> list[DataFrame]:
    """Read several tables of a `Dataset` from the same snapshot."""
    dataset = Dataset(spark, folder)
    return [dataset.read(table) for table in tables]


def read_sales_backlog(spark: SparkSession, folder: Location) -> DataFrame:
    return read_table(spark, folder, RAW_SALES)


def _export_name(table: Table) -> str:
    return f"{table.name}.parquet"
