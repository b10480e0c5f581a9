"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

Each shard consists of three headerless little-endian files:

- ``<shard>.ids``: the concatenated token ids of its documents, as unsigned 16-bit integers, or
  32-bit if the vocabulary requires it;
- ``<shard>.offsets``: the start offset of each document in those ids, followed by the total
  token count, as unsigned 64-bit integers;
- ``<shard>.docs``: the ``doc_id`` of each document, as signed 64-bit integers.

``manifest.json`` lists the shards in order with their global document and token offsets. It is
written last, so a folder without a manifest is incomplete.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, lengths_to_offsets, iter_bounded_slices
from tillhouse.llm.files import create_file, create_output_folder, open_file
from tillhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
)
from tillhouse.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.frames import create_local_dataframe

MANIFEST = "manifest.json"

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_SHARD_SCHEMA = "name string, n_docs long, n_without_id long, n_tokens long"
_BATCH_TOKENS = 1 << 20
_BATCH_DOCS = 1 << 16


def write_token_files(
    docs: DataFrame,
    output: Location,
    tokenizer_path: Location,
    end_id: int,
    shards: int | None = None,
) -> dict:
    """Encode each full text, append ``end_id``, and write the token ids sorted by ``doc_id``.

    Returns the manifest. ``output`` must be new or empty. Documents are range-partitioned by id
    across ``shards`` tasks, by default one per shuffle partition. Each task streams its own files
    and reports its counts. The prefix sums of those counts are the shards' base offsets.

    Rows are not deduplicated, and a null or empty text is encoded as just ``end_id``.
    Null ids sort first, and ties on id are broken by the hash of the text.
    """
    folder = create_output_folder(docs.sparkSession, output)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    id_type = "<u2" if max(tokenizer.load().largest_id(), end_id) < 1 << 16 else "<u4"

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    partitioned_docs = select_id_and_text(docs).repartitionByRange(
        shards or get_shuffle_partitions(docs), *sort_keys
    )
    write_partition = partial(
        _write_shard, folder.path, tokenizer, end_id, np.dtype(id_type)
    )
    shard_stats = map_batches(
        partitioned_docs.sortWithinPartitions(*sort_keys),
        write_partition,
        _SHARD_SCHEMA,
    ).toArrow()

    shard_stats = shard_stats.sort_by("name")
    for count_col, base_col in (("n_docs", "doc_base"), ("n_tokens", "token_base")):
        shard_stats = shard_stats.append_column(
            base_col,
            pa.array(lengths_to_offsets(shard_stats[count_col].to_numpy())[:-1]),
        )
    manifest = {"id_type": id_type, "end_id": end_id, "shards": shard_stats.to_pylist()}
    folder.write_text(f".{MANIFEST}", json.dumps(manifest, indent=1))
    folder.move_in(folder.child(f".{MANIFEST}"), MANIFEST)
    return manifest


def read_token_files(spark: SparkSession, location: Location) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset across all shards. ``ids`` holds its token ids
    as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, location)
    manifest = json.loads(folder.read_text(MANIFEST))
    shard_rows = [list(shard.values()) for shard in manifest["shards"]]
    shards = create_local_dataframe(
        spark, shard_rows, f"{_SHARD_SCHEMA}, doc_base long, token_base long"
    )
    return map_batches(
        shards.repartition(max(len(shard_rows), 1)),
        partial(_read_shards, folder.path, np.dtype(manifest["id_type"])),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    folder: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    id_type: np.dtype,
    batches: Batches,
) -> Iterator[dict]:
    name = f"shard-{TaskContext.get().partitionId():08d}"
    n_docs = n_without_id = n_tokens = 0
    with (
        create_file(f"{folder}/{name}.ids") as ids_file,
        create_file(f"{folder}/{name}.offsets") as offsets_file,
        create_file(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for doc_ids, texts in iter_text_blocks(batches):
            token_ids, offsets = tokenizer.load().encode(texts, end_id)
            ids_file.write(token_ids.astype(id_type))
            offsets_file.write((n_tokens + offsets[1:]).astype(_OFFSET_TYPE))
            docs_file.write(doc_ids.fill_null(0).to_numpy().astype(_DOC_ID_TYPE))
            n_docs += len(doc_ids)
            n_without_id += doc_ids.null_count
            n_tokens += len(token_ids)
    yield dict(
        name=[name], n_docs=[n_docs], n_without_id=[n_without_id], n_tokens=[n_tokens]
    )


def _read_shards(folder: str, id_type: np.dtype, batches: Batches) -> Iterator[dict]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        stem = f"{folder}/{shard['name']}"
        for start in range(0, shard["n_docs"], _BATCH_DOCS):
            end = min(start + _BATCH_DOCS, shard["n_docs"])
            offsets = _read_array_range(
                f"{stem}.offsets", _OFFSET_TYPE, start, end + 1
            ).astype(np.int64)
            doc_ids = pa.array(
                _read_array_range(f"{stem}.docs", _DOC_ID_TYPE, start, end),
                mask=np.arange(start, end) < shard["n_without_id"],
            )
            for row_slice in iter_bounded_slices(offsets, _BATCH_TOKENS):
                batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
                token_ids = _read_array_range(
                    f"{stem}.ids", id_type, batch_offsets[0], batch_offsets[-1]
                )
                yield dict(
                    doc_id=doc_ids[row_slice],
                    start=shard["token_base"] + batch_offsets[:-1],
                    n_tokens=np.diff(batch_offsets),
                    ids=binary_array(
                        token_ids.astype(ID_TYPE), batch_offsets - batch_offsets[0]
                    ),
                )


def _read_array_range(uri: str, dtype: np.dtype, start: int, end: int) -> np.ndarray:
    """Read elements ``[start, end)`` of a flat file, as a memory-mapped view if it is mounted."""
    with open_file(uri) as file:
        if file.size() < end * dtype.itemsize:
            raise EOFError(f"{uri} is shorter than its manifest and offsets say")
        file.seek(start * dtype.itemsize)
        return np.frombuffer(file.read_buffer((end - start) * dtype.itemsize), dtype)
