"""Helpers for running vectorised Python on whole texts in Spark tasks, in size-bounded blocks."""

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.arrays import byte_view, iter_bounded_slices
from tillhouse.sources.scratch import ScratchFolder

# Intermediate arrays use roughly 30 times the block size in memory.
BLOCK_BYTES = 2 << 20
# Unlike tokenization, per-text operations do not benefit from repeated words in a larger block.
_COLUMN_BLOCK_BYTES = 1 << 20
# Each Arrow batch sent to Python is held in several copies outside the Spark-managed heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

type Batches = Iterator[pa.RecordBatch]

_configured_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield document ids and texts in blocks of about ``block_bytes``, never splitting a text."""
    for batch in batches:
        for row_slice in iter_bounded_slices(byte_view(batch["text"])[1], block_bytes):
            yield batch["doc_id"][row_slice], batch["text"][row_slice]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = _COLUMN_BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column. It must return one value per text."""
    configure_executors(spark)

    @F.arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        row_slices = iter_bounded_slices(byte_view(texts)[1], block_bytes)
        return pa.concat_arrays(
            list(
                _iter_releasing_memory(
                    func(texts[row_slice]) for row_slice in row_slices
                )
            )
        )

    return apply_in_blocks(sanitize_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield batches as dictionaries of columns."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in _iter_releasing_memory(func(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed there.

    Also caps the Arrow batch size, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if (context := spark.sparkContext) in _configured_contexts:
        return
    package_dir = Path(tillhouse.__file__).parent
    # A package imported from an archive has already been distributed.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = ScratchFolder(spark)
        zip_name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        context.addPyFile(folder.child(zip_name))
    _configured_contexts.add(context)


def _iter_releasing_memory[T](results: Iterator[T]) -> Iterator[T]:
    """Yield each result after freeing unused memory that Arrow would hold until the worker exits."""
    for result in results:
        pa.default_memory_pool().release_unused()
        yield result
