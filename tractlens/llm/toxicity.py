"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling.

The model follows Wang and Manning, "Baselines and bigrams" (2012). Each feature is an n-gram's
saturated term frequency (TF), scaled by its log-count ratio between toxic and clean texts. Logistic
regression on the scaled features learns how much weight to give each ratio.

As in BM25, the saturated TF is 1 for a single occurrence and approaches an upper bound with more.
This distinguishes repeated abuse from a chance match. Long texts neither dilute an insult, as with
relative frequencies, nor accumulate harmless n-grams without bound, as with raw counts.

N-gram counting and regression are both distributed and use all labelled texts.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractlens.llm.char_ngrams import FEATURES, ngram_counts
from tractlens.llm.ragged import lengths_to_offsets
from tractlens.llm.runtime import ColumnBatch, map_batches, split_batches_by_size, store
from tractlens.llm.texts import text_or_empty

# Short n-grams are robust to inflection and misspelling. Long ones distinguish an insult's stem
# from harmless words with the same syllables.
NGRAM_ORDERS = (3, 4, 5, 6, 7, 8)

# Critical value of the likelihood-ratio statistic at p = 0.001.
MIN_EVIDENCE = 10.83

# TF saturation (BM25's k1): all repeats together add less than this multiple of one occurrence.
REPEAT_GAIN = 3.0

_SLICE_BYTES = 512 * 1024

# Each task emits its counts as one compressed row per feature range.
_FEATURE_RANGES = 1024

# Each task sends a model-sized gradient on every iteration, so use one task per core. Add more only
# if a task would exceed this many vector entries (about 200 MB).
_ENTRIES_PER_TASK = 2**24


@dataclass(frozen=True)
class ToxicityModel:
    """Selected hashed n-gram features with their log-count ratios and regression weights."""

    orders: Sequence[int]
    features: Sequence[int]
    ratios: Sequence[float]
    weights: Sequence[float]
    intercept: float
    repeat_gain: float = 0.0

    def strengths(self, counts: np.ndarray) -> np.ndarray:
        """Convert n-gram counts to BM25-style saturated term frequencies."""
        return counts * (self.repeat_gain + 1) / (counts + self.repeat_gain)

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse in later runs."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        """Deserialize a model written by :meth:`to_json`."""
        return cls(**json.loads(text))


def count_ngrams(
    labelled: DataFrame, orders: Sequence[int] = NGRAM_ORDERS
) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each ``feature``."""
    partial_counts = map_batches(
        _select_labelled_examples(labelled),
        partial(_count, orders),
        "range_no int, counts binary",
    )
    schema = "feature int, clean bigint, toxic bigint"
    return map_batches(
        partial_counts.repartition("range_no"), _sum_feature_counts, schema
    )


def compute_log_count_ratios(counts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Compute the ``ratio`` and ``evidence`` for each ``feature`` from :func:`count_ngrams`.

    ``ratio`` is the log ratio of the feature's relative frequencies in the two classes. Each feature
    gets ``2 * smoothing`` pseudocounts, split in proportion to the class totals so that rare
    n-grams are not biased towards either class. ``evidence`` is the likelihood-ratio statistic. The
    result is empty if either class is missing.
    """
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not all(totals):
        return counts.selectExpr("feature", "0D AS ratio", "0D AS evidence").filter(
            "false"
        )
    class_fractions = {
        "clean": totals[0] / sum(totals),
        "toxic": totals[1] / sum(totals),
    }

    def smoothed_rate(label: str) -> Column:
        return F.col(label) / class_fractions[label] + 2 * smoothing

    def g_test_term(label: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * class_fractions[label]
        return F.zeroifnull(2 * F.col(label) * F.log(F.col(label) / expected))

    return counts.select(
        "feature",
        F.log(smoothed_rate("toxic") / smoothed_rate("clean")).alias("ratio"),
        (g_test_term("toxic") + g_test_term("clean")).alias("evidence"),
    )


def fit_toxicity(
    labelled: DataFrame,
    orders: Sequence[int] = NGRAM_ORDERS,
    min_evidence: float = MIN_EVIDENCE,
    penalty: float = 1.0,
    max_iterations: int = 100,
    repeat_gain: float = REPEAT_GAIN,
) -> ToxicityModel:
    """Train a model on the ``text`` of every row with a ``toxic`` label of 0 or 1.

    N-grams below ``min_evidence`` are dropped. Model size is bounded by the number of hashed
    features. Training minimises the summed log loss plus an L2 term of ``penalty`` times half the
    squared weights. A ``repeat_gain`` of 0 uses only the presence of each n-gram.

    Null text is treated as empty, duplicate rows are all counted, and other labels and columns are
    ignored. If no features are selected, as with empty or single-class input, the model predicts
    the smoothed fraction of toxic rows for every text.
    """
    if repeat_gain < 0:
        raise ValueError("The gain of repeats cannot be negative.")
    examples = _select_labelled_examples(labelled)
    ratios = compute_log_count_ratios(store(count_ngrams(examples, orders)))
    selected = (
        ratios.filter(F.col("evidence") >= min_evidence).toArrow().sort_by("feature")
    )
    features = selected["feature"].to_pylist()
    log_ratios = selected["ratio"].to_pylist()
    model = ToxicityModel(list(orders), features, log_ratios, [], 0.0, repeat_gain)
    if not features:
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic = 1)", "count_if(toxic = 0)"
        ).first()
        return replace(model, intercept=math.log((n_toxic + 1) / (n_clean + 1)))

    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    schema = StructType().add("label", "double").add("features", VectorUDT())
    vectors = store(
        map_batches(examples, partial(_vectorize_batches, broadcast_model), schema)
    )
    entries_per_row = F.size(F.unwrap_udt("features")["indices"])
    n_examples, n_entries = vectors.agg(F.count("*"), F.sum(entries_per_row)).first()
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    lr = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=max_iterations
    )
    lr_model = lr.fit(
        vectors.coalesce(max(parallelism, math.ceil(n_entries / _ENTRIES_PER_TASK)))
    )
    return replace(
        model,
        weights=lr_model.coefficients.toArray().tolist(),
        intercept=lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full, untruncated ``text`` is toxic.

    Null or empty text has no n-grams and is scored from the intercept alone. Identical texts get
    identical scores. All rows and columns are kept, except that an existing ``score`` is replaced.
    """
    unscored = docs.drop("score")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*unscored.schema]).add("score", "double")
    return map_batches(unscored, partial(_score_batches, broadcast_model), schema)


def _select_labelled_examples(labelled: DataFrame) -> DataFrame:
    examples = labelled.select(text_or_empty(), F.col("toxic").try_cast("double"))
    return examples.filter("toxic IN (0, 1)")


def _count(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    counts = np.zeros(2 * FEATURES, np.uint32)
    for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
        text_idx, feature_ids, _ = ngram_counts(batch["text"], orders)
        labels = batch["toxic"].to_numpy().astype(np.int64)
        np.add.at(counts, 2 * feature_ids + labels[text_idx], np.uint32(1))
    ranges = counts.reshape(_FEATURE_RANGES, -1)
    compress = zstandard.ZstdCompressor(level=1).compress
    nonempty_ranges = np.flatnonzero(ranges.any(axis=1))
    # Byte-shuffle the counts, low bytes first, so the high bytes form compressible runs of zeros.
    byte_planes = (
        ranges[i].view(np.uint8).reshape(-1, 4).T.tobytes() for i in nonempty_ranges
    )
    yield {"range_no": nonempty_ranges, "counts": [*map(compress, byte_planes)]}


def _sum_feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    totals = np.zeros((FEATURES, 2), np.int64)
    decompress = zstandard.ZstdDecompressor().decompress
    ranges = totals.reshape(_FEATURE_RANGES, -1)
    for batch in batches:
        for range_no, compressed in zip(
            batch["range_no"].to_pylist(), batch["counts"].to_pylist()
        ):
            byte_planes = np.frombuffer(decompress(compressed), np.uint8).reshape(4, -1)
            ranges[range_no] += np.column_stack(byte_planes).view(np.uint32).ravel()
    clean, toxic = totals.T
    feature_ids = np.flatnonzero(clean | toxic)
    yield {
        "feature": feature_ids,
        "clean": clean[feature_ids],
        "toxic": toxic[feature_ids],
    }


def _extract_known_features(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its features' row indices, model indices and saturated TFs."""
    features = np.array(model.features, np.int64)
    is_known = np.zeros(FEATURES, bool)
    is_known[features] = True
    for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
        text_idx, feature_ids, counts = ngram_counts(
            batch["text"].fill_null(""), model.orders, is_known
        )
        yield batch, text_idx, np.searchsorted(features, feature_ids), model.strengths(
            counts
        )


def _vectorize_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    ratios = np.array(model.value.ratios)
    for batch, text_idx, feature_idx, tf in _extract_known_features(
        model.value, batches
    ):
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
        # Match the struct layout of a sparse vector in Spark's VectorUDT.
        fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(ratios), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, ratios[feature_idx] * tf),
        }
        yield {
            "label": batch["toxic"],
            "features": pa.record_batch(fields).to_struct_array(),
        }


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    coefficients = np.multiply(model.value.ratios, model.value.weights)
    for batch, text_idx, feature_idx, tf in _extract_known_features(
        model.value, batches
    ):
        log_odds = (
            np.bincount(text_idx, coefficients[feature_idx] * tf, len(batch))
            + model.value.intercept
        )
        score = np.exp(-np.logaddexp(0, -log_odds))
        yield dict(zip(batch.column_names, batch.columns)) | {"score": score}
