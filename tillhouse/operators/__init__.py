"""Storage-agnostic DataFrame transformations."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Operators that need an intermediate table take a checkpoint function like `ScratchFolder.keep`,
# which writes a DataFrame to durable storage and returns it with a known size and no lineage.
type Keep = Callable[[DataFrame], DataFrame]
