"""Quality classifier using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only the normal equations, which each partition accumulates over its labelled rows. Accumulating
them per fold gives every row an out-of-fold score at no extra cost, and the calibration is fitted
to those scores to avoid leakage. All labelled rows are used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

# (numerator, denominator) pairs. A square-root transform is applied to spread out small ratios.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("word_chars - n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_letterless_words", "n_words"),
    ("n_doubled_marks", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_lines - n_closed_lines", "n_lines"),
    ("n_lines", "n_words"),
    ("n_words", "word_chars"),
)
_FEATURE_EXPRS = (
    "log1p(n_words)",
    *(
        f"sqrt(coalesce(try_divide({numerator}, {denominator}), 0))"
        for numerator, denominator in _RATIO_FEATURES
    ),
)
_FEATURE_ARRAY_SQL = f"array({', '.join(_FEATURE_EXPRS)})"
_MIN_STDDEV = 0.01
_ROW_BATCH_SIZE = 2048
_ROWS_PER_TASK = 1_000_000
_MAX_PARTIAL_SUMS = 4
_BINS_PER_UNIT = 200


class KernelSettings(NamedTuple):
    """Hyperparameters: Fourier feature count, bandwidth (in standard deviations), ridge penalty."""

    features: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.03
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Random features whose dot products approximate a Gaussian kernel, plus a final bias of 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        """Sample a random feature map, given one kernel length scale per input dimension."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(inputs))])

    def in_chunks(self, inputs: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Transform an Arrow column in batches, yielding each row slice and its features."""
        matrix = inputs.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(matrix), _ROW_BATCH_SIZE):
            row_slice = slice(start, start + _ROW_BATCH_SIZE)
            yield row_slice, self(matrix[row_slice])


@dataclass(frozen=True)
class QualityClassifier:
    """Ridge weights over Fourier features, with an isotonic curve from raw score to probability."""

    fourier: FourierMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def with_scores(self, doc_stats: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1 to the output of `with_statistics`.

        The score depends only on the text. Null and empty texts get the same score, as do
        duplicate rows. An existing `score` column is replaced.
        """

        @F.arrow_udf("double")
        def score(inputs: pa.Array) -> pa.Array:
            predictions = np.empty(len(inputs))
            for row_slice, features in self.fourier.in_chunks(inputs):
                predictions[row_slice] = (features * self.weights).sum(axis=1)
            return pa.array(np.interp(predictions, self.raw_scores, self.probabilities))

        return doc_stats.withColumn("score", score(F.expr(_FEATURE_ARRAY_SQL)))


def fit_isotonic_curve(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    `bins` holds (count, score sum, label sum) tuples, sorted by score.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [sums.tobytes()]})


def _accumulate_gram_matrices(
    fourier: FourierMap, shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate each fold's Gram matrix `Z.T @ Z`, with `Z.T @ y` as an extra column."""
    sums = np.zeros(shape)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        labels = batch["label"].to_numpy()
        for row_slice, features in fourier.in_chunks(batch["inputs"]):
            augmented = np.column_stack([features, labels[row_slice]])
            for fold in np.unique(folds[row_slice]):
                fold_rows = augmented[folds[row_slice] == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
    yield _to_record_batch(sums)


def _merge_partial_sums(
    shape: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    partial_sums = (
        np.frombuffer(value.as_py()) for batch in batches for value in batch["sums"]
    )
    return sum(
        (partial_sum.reshape(shape) for partial_sum in partial_sums), np.zeros(shape)
    )


def _compute_normal_equations(
    examples: DataFrame, fourier: FourierMap, n_folds: int
) -> np.ndarray:
    """Compute the normal equations for each fold.

    Two-level aggregation keeps the data collected to the driver from growing with partition count.
    """
    shape = n_folds, len(fourier.phases) + 1, len(fourier.phases) + 2
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = (
        examples.repartition(max(parallelism, examples.count() // _ROWS_PER_TASK))
        .mapInArrow(partial(_accumulate_gram_matrices, fourier, shape), "sums binary")
        .repartition(_MAX_PARTIAL_SUMS)
        .mapInArrow(
            lambda batches: iter(
                [_to_record_batch(_merge_partial_sums(shape, batches))]
            ),
            "sums binary",
        )
    )
    return _merge_partial_sums(shape, partial_sums.toArrow().to_batches())


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights, regularised towards a constant prediction of 0.5."""
    gram = equations[:, :-1]
    moments = equations[:, -1].copy()
    moments[-1] += penalty * 0.5
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _bin_out_of_fold_scores(
    examples: DataFrame, fourier: FourierMap, weights: np.ndarray
) -> list:
    """Compute out-of-fold scores and aggregate the examples into a few hundred score bins."""

    @F.arrow_udf("double")
    def raw_score(inputs: pa.Array, folds: pa.Array) -> pa.Array:
        predictions = np.empty(len(inputs))
        for row_slice, features in fourier.in_chunks(inputs):
            predictions[row_slice] = (
                features * weights[folds.to_numpy()[row_slice]]
            ).sum(axis=1)
        return pa.array(predictions.clip(-0.5, 1.5))

    bins = (
        examples.withColumn("raw", raw_score("inputs", "fold"))
        .groupBy(F.floor(F.col("raw") * _BINS_PER_UNIT))
        .agg(F.count("*"), F.sum("raw"), F.sum("label"))
    )
    return [row[1:] for row in sorted(bins.collect())]


def fit_classifier(
    doc_stats: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityClassifier:
    """Train a quality classifier on the output of `with_statistics`.

    `labels` provides the target `quality` (0 or 1) by `doc_id`. Labels with a null id or value are
    ignored, and multiple labels for one id are averaged. Duplicate documents count once. If no
    document is labelled, every score is 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    examples = checkpoint_and_clean_shuffle(
        doc_stats.selectExpr("doc_id", f"{_FEATURE_ARRAY_SQL} AS inputs")
        .join(mean_labels, "doc_id")
        .distinct()
        # Assign duplicate texts to the same fold to prevent leakage between folds.
        .selectExpr(
            "inputs", "label", f"pmod(xxhash64(inputs), {settings.folds}) AS fold"
        )
    )
    stddevs = examples.select(
        *(F.stddev_pop(F.col("inputs")[i]) for i in range(len(_FEATURE_EXPRS)))
    )
    scales = np.array([max(stddev or 0, _MIN_STDDEV) for stddev in stddevs.first()])
    fourier = FourierMap.draw(
        settings.bandwidth * scales, settings.features, settings.seed
    )

    fold_equations = _compute_normal_equations(examples, fourier, settings.folds)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total_equations - equations, settings.penalty)
            for equations in fold_equations
        ]
    )
    bins = _bin_out_of_fold_scores(examples, fourier, out_of_fold_weights) or [
        (1, 0.5, 0.5)
    ]
    return QualityClassifier(
        fourier,
        _solve_ridge(total_equations, settings.penalty),
        *fit_isotonic_curve(bins),
    )
