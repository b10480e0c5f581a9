"""Start streaming queries that use the warehouse as their sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import Warehouse

# By default, the file source ignores files more than a week older than the latest file.
# Late-arriving deliveries must always be processed.
NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}


def start_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    It runs every ``trigger_interval`` (e.g. "5 minutes") or, if none is given, processes all
    available data and stops. The checkpoint is stored in the warehouse under ``name``, so both
    are backed up and restored together, and a query restarted with the same name resumes from it.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.root.child(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )
