"""Quality filtering with two fixed rules followed by an isolation forest on the rule statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import struct_array
from tillhouse.llm.isolation_forest import IsolationForest
from tillhouse.llm.rule_statistics import COUNT_FIELDS, count_block, rule_statistics
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.sources.scratch import ScratchFolder, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 20_000

_NUM_TREES = 200
# Keep samples small: low-quality documents form clusters, which would look normal to a tree
# trained on many of their members.
_SAMPLES_PER_TREE = 32
# Number of equal steps in the threshold search over the score range 0 to 1.
_SCORE_STEPS = 10_000
# Size of the labelled-id bitmap in 64-bit words, independent of the number of labels.
_BITMAP_WORDS = 1 << 16
# Isolation forest features: the ratios that heuristic quality rules apply thresholds to.
_FEATURE_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_symbol_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score allowed for a document."""

    forest: IsolationForest
    threshold: float = 1.0

    def judge(self, counts: pa.StructArray) -> pa.StructArray:
        """Return ``base_failed``, ``kept`` and ``anomaly_score`` for a `rule_statistics` batch."""
        failed = _fails_base_rules(_fields(counts))
        score = self.forest.score(_build_features(counts))
        passed = ~failed & (score <= self.threshold)
        return struct_array(base_failed=failed, kept=passed, anomaly_score=score)

    def verdict(self, counts: Column | str) -> Column:
        """Apply `judge` to a column as an Arrow UDF."""

        @F.arrow_udf(
            "struct<base_failed: boolean, kept: boolean, anomaly_score: double>"
        )
        def judge(batch: pa.Array) -> pa.Array:
            return self.judge(batch)

        return judge(counts)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, fit_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, `rule_statistics` and quality prediction columns.

    A document fails the base rules if it has fewer than 20 words (including null and empty texts)
    or over 30% of its words are in repeated windows. Other documents are kept unless their anomaly
    score exceeds the threshold; see `fit_quality_model`. The prediction depends only on the full
    text, so duplicate rows and rows with a null id are evaluated like any other.
    """
    counts_df = materialize(_compute_counts(docs))
    model = fit_quality_model(counts_df, labels, fit_rows)
    predictions = counts_df.withColumn("verdict", model.verdict("counts"))
    return predictions.select("doc_id", "counts.*", "verdict.*")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, fit_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns.

    Statistics are computed on the labelled texts to fit the model, then on all texts to apply it.
    The texts are never shuffled.
    """
    model = fit_quality_model(
        _compute_counts(_prefilter_labelled(docs, labels)), labels, fit_rows
    )

    # Computing statistics and scoring in one UDF uses one Python worker per task instead of two.
    def passes_filter(texts: pa.Array) -> pa.Array:
        return model.judge(count_block(texts)).field("kept")

    return docs.filter(apply_text_udf(docs.sparkSession, passes_filter, "boolean"))


def fit_quality_model(
    counts_df: DataFrame, labels: DataFrame, fit_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on the labelled (``doc_id``, ``counts``) rows that pass the base rules.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 or 0. Null labels are ignored, and the highest
    label per id is used. The forest is trained on at most ``fit_rows`` labelled rows, sampled by
    hash. The threshold minimizes misclassifications over *all* labelled rows. Calibration requires
    both positive and negative labels; otherwise the forest rejects no documents.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("quality") > 0).alias("good")).dropna()
    )
    with ScratchFolder(counts_df.sparkSession) as scratch:
        labelled = scratch.keep(counts_df.join(doc_labels, "doc_id"))
        labelled = labelled.filter(~_fails_base_rules(F.col("counts")))
        forest = IsolationForest(
            _sample_features(labelled, fit_rows), _NUM_TREES, _SAMPLES_PER_TREE
        )
        return QualityModel(forest, _calibrate_threshold(labelled, forest))


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled rows using a broadcast bitmap of id hashes, allowing false positives."""
    id_hash = F.xxhash64(F.col("doc_id").try_cast("long"))
    word = F.pmod(id_hash, F.lit(_BITMAP_WORDS))
    bit = F.shiftrightunsigned(id_hash, 58).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = labels.groupBy(word.alias("word")).agg(bits.alias("bits"))
    is_bit_set = (word == F.col("word")) & (F.bit_get("bits", bit) == 1)
    return docs.select("doc_id", "text").join(
        F.broadcast(bitmap), is_bit_set, "left_semi"
    )


def _compute_counts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", rule_statistics(docs.sparkSession).alias("counts"))


def _fails_base_rules(counts: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _fields(counts: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: counts.field(name).to_numpy() for name in COUNT_FIELDS}


def _build_features(counts: pa.StructArray) -> np.ndarray:
    fields = _fields(counts)
    return np.column_stack(
        [fields[num] / np.maximum(fields[denom], 1) for num, denom in _FEATURE_RATIOS]
    )


def _sample_features(labelled: DataFrame, limit: int) -> np.ndarray:
    """Return features for the rows with the smallest hashes, independent of partitioning."""
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    # Prefilter so that each task does not have to send its own top ``limit`` rows.
    candidates = labelled.filter(sample_key * labelled.count() < 2 * limit)
    sample = candidates.orderBy(sample_key, "counts").limit(limit).toArrow()
    return _build_features(sample["counts"].combine_chunks())


def _calibrate_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    score = QualityModel(forest).verdict("counts")["anomaly_score"]
    score_bin = F.ceil(score * _SCORE_STEPS).alias("step")
    negatives, positives = histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_positive, bin_idx, count in (
        labelled.groupBy("good", score_bin).count().collect()
    ):
        histogram[int(is_positive), bin_idx] = count
    if not (positives.any() and negatives.any()):
        return 1.0
    errors = negatives.cumsum() + positives.sum() - positives.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
