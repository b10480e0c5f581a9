"""Defaults for the jobs that run on a `Dataset`.

These jobs treat the ``tables`` folder as read-only input. They write to the given ``warehouse``
or ``output`` folder, which defaults to a new folder under the shared scratch location.
"""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.plans.loading import load
from tillhouse.sources.datasets import Dataset
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

log = logging.getLogger(__name__)

# Exports are static, so jobs default to a fixed run time to keep reruns reproducible.
EXPORT_CLOCK = datetime(2025, 11, 29)


def open_warehouse(
    spark: SparkSession,
    tables: Location,
    root: Location | None,
    *required_tables: Table
) -> Warehouse:
    """Open a warehouse, initializing any missing ``required_tables`` from the dataset."""
    dataset = Dataset(spark, tables)
    warehouse = Warehouse(spark, root or _new_folder(spark, "warehouse"))
    with load(warehouse) as txn:
        for table in required_tables:
            if not txn.folders_of(table):
                txn.point(table, dataset.folders_of(table))
    return warehouse


def output_folder(spark: SparkSession, output: Location | None) -> Folder:
    return Folder(spark, output or _new_folder(spark, "output"))


def _new_folder(spark: SparkSession, label: str) -> str:
    path = new_scratch_path(spark, label)
    log.info("no %s folder was given; using %s", label, path)
    return path
