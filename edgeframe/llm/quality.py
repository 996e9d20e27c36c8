"""A quality classifier on document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the regression linear.
Each partition computes partial sums of the normal equations, so training uses every labelled row with fixed-size state.
The sums are aggregated per fold, which gives each row an out-of-fold score for calibration.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.llm import batches
from edgeframe.llm.calibration import binned_labels, fit_isotonic
from edgeframe.llm.hashing import hash_words, mix64
from edgeframe.support.scratch import ScratchTable

# Byte classes. The fraction of a text's bytes in each class is one statistic.
_BYTE_KINDS = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".?",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "distinct_pairs",
    "echoes",
    *_BYTE_KINDS,
)

_KIND_OF_BYTE = sum(
    kind * batches.byte_lookup_table(members).astype(np.uint8)
    for kind, members in enumerate(_BYTE_KINDS.values(), 1)
)
_FOLDS = 3
_ROWS_PER_PARTITION = 1_000_000
# Clip z-scores to this range so that outliers score like the most extreme training examples.
_MAX_Z_SCORE = 6


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``: the ``STATISTICS`` of the full ``text``, all 0 if it is null or empty."""
    return docs.withColumn(
        "statistics",
        batches.batched_text_udf(_compute_statistics, "array<double>")("text"),
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per statistics array. The last feature is a constant 1 for the intercept."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        standardised = np.clip(
            (values - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        cosine_features = math.sqrt(2 / len(self.phases)) * np.cos(
            standardised @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights on Fourier features, with the knots of the isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``, else 0).

        ``docs`` must come from ``with_statistics``. Every row is scored on its statistics alone and keeps its columns.
        """

        @F.arrow_udf("double")
        def predict_proba(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.features(statistics) @ self.weights, *self.knots).round(
                    9
                )
            )

        scored = docs.withColumn("score", predict_proba("statistics"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all ``docs`` (from ``with_statistics``) that have a ``label``, joined on ``doc_id``.

    ``bandwidth`` is the kernel width in standard deviations. Labels other than 0 and 1, rows with a null id and all
    other columns are ignored. An id with both labels is treated as 0, and documents are not deduplicated. If there is
    only one class, every score equals that class; with no labelled documents, every score is 0.5.
    """
    targets = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS)).alias("fold")
    examples = docs.select("doc_id", "statistics").join(targets, "doc_id")
    labelled = ScratchTable(examples.select("statistics", "label", fold))
    features = _sample_fourier_features(labelled.rows, n_features, bandwidth, seed)
    sums_by_fold = _normal_equations(labelled, features)

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(sums[:, :-1] + ridge * np.eye(len(sums)), sums[:, -1])

    out_of_fold_weights = np.array(
        [solve_ridge(sums_by_fold.sum(axis=0) - sums) for sums in sums_by_fold]
    )

    @F.arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "rf,rf->r", features(statistics), out_of_fold_weights[folds.to_numpy()]
            )
        )

    scored = labelled.rows.withColumn(
        "score", predict_out_of_fold("statistics", "fold")
    )
    knots = fit_isotonic(*binned_labels(scored, F.col("score"), F.col("label")))
    labelled.drop()
    return QualityModel(features, solve_ridge(sums_by_fold.sum(axis=0)), knots)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, text_bounds = batches.utf8_bytes(texts)
    words = hash_words(texts)
    word_lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), words.hashes])
    prev_hashes[words.bounds] = 0

    def divide_by_word_count(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    def compute_distinct_ratio(hashes: np.ndarray) -> np.ndarray:
        return divide_by_word_count(
            np.diff(batches.distinct_per_row(hashes, words.bounds)[1])
        )

    columns = [
        np.log1p(n_words),
        np.log1p(
            divide_by_word_count(
                np.diff(batches.lengths_to_offsets(word_lengths)[words.bounds])
            )
        ),
        divide_by_word_count(batches.count_per_row(word_lengths <= 3, words.bounds)),
        compute_distinct_ratio(words.hashes),
        compute_distinct_ratio(mix64(prev_hashes[:-1]) + words.hashes),
        divide_by_word_count(
            batches.count_per_row(prev_hashes[:-1] == words.hashes, words.bounds)
        ),
    ]
    kinds = _KIND_OF_BYTE.take(data)
    n_bytes = np.maximum(np.diff(text_bounds), 1)
    columns += [
        batches.count_per_row(kinds == kind + 1, text_bounds) / n_bytes
        for kind in range(len(_BYTE_KINDS))
    ]
    return batches.matrix_to_list_array(np.stack(columns, axis=1))


def _sample_fourier_features(
    labelled: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = labelled.agg(
        *map(F.avg, stat_columns), *map(F.stddev_pop, stat_columns)
    ).first()
    centre, scale = np.array([moment or 0.0 for moment in moments]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(scale=1 / bandwidth, size=(len(STATISTICS), n_features))
    return FourierFeatures(
        centre,
        np.maximum(scale, 0.01),
        frequencies,
        rng.uniform(0, 2 * np.pi, n_features),
    )


def _normal_equations(labelled: ScratchTable, features: FourierFeatures) -> np.ndarray:
    """Return each fold's Gram matrix ``X.T @ X``, augmented with ``X.T @ y`` as the last column."""
    n_weights = len(features.phases) + 1
    parallelism = labelled.rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(parallelism, labelled.count // 1_000),
        labelled.count // _ROWS_PER_PARTITION,
        1,
    )
    sum_partition = partial(
        _partition_sums, features, (_FOLDS, n_weights, n_weights + 1)
    )
    partial_sums = labelled.rows.repartition(n_tasks).mapInArrow(
        sum_partition, "cell bigint, share double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("share").alias("total")).toArrow()
    sums = np.zeros((_FOLDS, n_weights, n_weights + 1))
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return sums


def _partition_sums(
    features: FourierFeatures,
    shape: tuple[int, int, int],
    partition: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(shape)
    for batch in partition:
        rows = np.column_stack(
            [features(batch["statistics"]), batch["label"].to_numpy()]
        )
        for fold, fold_sums in enumerate(sums):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            fold_sums += fold_rows[:, :-1].T @ fold_rows
    yield pa.record_batch({"cell": np.arange(sums.size), "share": sums.ravel()})
