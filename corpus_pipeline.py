"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the corpus folder with the
tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns. See the operators' docstrings for how nulls, ties and duplicate rows are handled.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boilerplate import drop_boilerplate
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.packing import tokenize_and_split, pack_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import start_session
from tillhouse.sources.folders import Folder, Location, escape_glob
from tillhouse.sources.scratch import ScratchFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Drop documents that are too short, are repetitive or have anomalous statistics."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Drop boilerplate lines repeated across a source's documents, and recompute ``n_chars``."""
    cleaned_df = drop_boilerplate(docs, host="source")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop documents with ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Return one row per document piece, with its token ids, checksum and sequence position."""
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: Location, output: Location | None = None
) -> DataFrame:
    """Run all stages on the corpus and return the final stage's output.

    Each stage's result is written as Parquet to a folder named after the stage, and read back as
    the next stage's input. Without ``output``, these folders last only as long as the application.
    """
    output_folder = Folder(spark, output) if output else ScratchFolder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(output_folder.child(name))
        docs = spark.read.parquet(escape_glob(output_folder.child(name)))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus, arguments.output)
