"""Document quality classifier: kernel ridge regression on text statistics, with calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a linear
model. The normal equations are accumulated per partition, so training uses every labelled document
while only a fixed-size matrix is collected to the driver. Aggregating them by fold provides
out-of-fold scores for isotonic calibration without another training pass over the data.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TokenizedTexts,
    is_in_byte_set,
    list_array_to_matrix,
    count_per_segment,
    count_lines_and_duplicates,
    matrix_to_list_array,
    to_utf8_buffers,
)
from tillhouse.llm.corpus import Batches, filter_texts, map_texts
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.scratch import materialise

THRESHOLD = 0.3
FOLDS = 5

# Uppercase letters, digits, markup symbols, pipes, exclamation/question marks and other punctuation.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&<>{}^~",
    "|",
    "!?",
    ".,;:",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 10

# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
MIN_FEATURE_SCALE = 0.1

# Bin width for calibration. Ridge scores are clipped to [-1, 2] before binning.
SCORE_STEP = 1 / 512


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from `ridge_scores` to `chances`.

    `chances` holds probabilities of good quality. The regression fits residuals from `prior`, the
    fraction of positive examples, so an out-of-distribution text scores close to the prior instead
    of being rejected as an outlier.
    """

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    chances: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        ridge_score = self.prior + self.features(statistics) @ self.weights
        return np.interp(ridge_score, self.ridge_scores, self.chances)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for each row, computed only from that row's full text.

    Null text is treated as empty, and both are scored normally. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    return map_texts(
        docs,
        lambda texts: [matrix_to_list_array(compute_text_statistics(texts))],
        "statistics array<float>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows of `document_statistics` that have a `quality` (0 or 1) in `labels`.

    Null labels and ids are ignored, and multiple labels for one document are averaged. With no
    training examples, every text scores 0.5. `bandwidth` is the kernel's length scale in
    standard deviations of the statistics.
    """
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    labelled = lookup_join(
        statistics.select("doc_id", "statistics"), mean_labels, "doc_id", "inner"
    )
    examples = materialise(labelled.select(fold, "statistics", "label"))

    stddevs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(NUM_STATISTICS)
    )
    prior, *stddevs = examples.agg(F.avg("label"), *stddevs).fillna(0.5).first()
    features = FourierFeatures.draw(
        bandwidth * np.maximum(stddevs, MIN_FEATURE_SCALE), n_features, seed
    )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(n_features), equations[:, -1]
        )

    fold_equations = _build_normal_equations(examples, features, prior)
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(total_equations - held_out) for held_out in fold_equations]
    )
    curve = _fit_calibration_curve(examples, features, out_of_fold_weights, prior)
    return QualityModel(features, solve_ridge(total_equations), prior, *curve)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` (probability of good quality) per `document_statistics` row."""

    @F.arrow_udf("double")
    def predict_probability(values: pa.Array) -> pa.Array:
        return pa.array(model(list_array_to_matrix(values, NUM_STATISTICS)))

    return statistics.select("doc_id", predict_probability("statistics").alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on `labels` and keep the rows scoring at least `threshold`, with all their columns.

    A Bloom filter limits the training statistics to labelled documents plus a few false positives.
    Text is never shuffled by id.
    """
    labelled = BloomFilter(labels.select("doc_id")).passed(docs)
    model = fit_quality_model(materialise(document_statistics(labelled)), labels)
    return filter_texts(
        docs, lambda texts: model(compute_text_statistics(texts)) >= threshold
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: log1p of sizes and square roots of ratios, all 0 for empty text."""
    data, offsets = to_utf8_buffers(texts)
    words = TokenizedTexts(texts)
    lengths = words.lengths()
    n_words = np.maximum(words.counts, 1)
    n_lines, n_duplicate_lines = count_lines_and_duplicates(texts)

    word_doc_keys = words.codes * len(texts) + words.owners
    unique_keys, word_ids, term_counts = np.unique(
        word_doc_keys, return_inverse=True, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys % len(texts), term_counts - 1)
    next_word_ids = np.roll(word_ids, -1)
    next_word_ids[words.offsets[1:][words.counts > 0] - 1] = len(unique_keys)
    is_duplicate_bigram = np.ones(len(word_doc_keys), bool)
    bigrams = word_ids * (len(unique_keys) + 1) + next_word_ids
    is_duplicate_bigram[np.unique(bigrams, return_index=True)[1]] = False

    sizes = [
        words.counts,
        words.sums(lengths) / n_words,
        words.counts / np.maximum(n_lines, 1),
    ]
    ratios = [
        *(
            count_per_segment(is_in_byte_set(data, chars.encode()), offsets)
            / np.maximum(np.diff(offsets), 1)
            for chars in CHARACTER_CLASSES
        ),
        words.sums(lengths <= 3) / n_words,
        words.sums(lengths > 20) / n_words,
        (words.counts - np.bincount(unique_keys % len(texts), minlength=len(texts)))
        / n_words,
        max_repeats / n_words,
        words.sums(word_ids == next_word_ids) / n_words,
        words.sums(is_duplicate_bigram) / n_words,
        n_duplicate_lines / np.maximum(n_lines, 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)]).astype(np.float32)


def fit_isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `sums / counts` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sums, pool_counts, pool_lengths = np.transpose(pools)
    return np.repeat(pool_sums / pool_counts, pool_lengths.astype(int))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold."""
    n_features = len(features.phases)
    shape = FOLDS, n_features, n_features + 1

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = features(
                list_array_to_matrix(batch["statistics"], NUM_STATISTICS)
            )
            rows = np.column_stack([design_matrix, batch["label"].to_numpy() - prior])
            for fold in range(FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            equations = matrix_to_list_array(sums.reshape(-1, n_features + 1))
            yield pa.record_batch({"row": np.arange(len(equations)), "sums": equations})

    partial_sums = examples.mapInArrow(sum_partition, "row bigint, sums array<double>")
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    totals = partial_sums.groupBy("row").agg(vector_sum.alias("sums")).toArrow()
    equations = np.zeros((FOLDS * n_features, n_features + 1))
    equations[totals["row"].to_numpy()] = list_array_to_matrix(
        totals["sums"], n_features + 1
    )
    return equations.reshape(shape)


def _fit_calibration_curve(
    examples: DataFrame,
    features: FourierFeatures,
    out_of_fold_weights: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return binned out-of-fold ridge scores and their calibrated probabilities."""

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        fold_scores = (
            prior
            + features(list_array_to_matrix(statistics, NUM_STATISTICS))
            @ out_of_fold_weights.T
        )
        scores = fold_scores[np.arange(len(fold)), fold.to_numpy()].clip(-1, 2)
        return pa.array(np.round(scores / SCORE_STEP) * SCORE_STEP)

    bins = examples.groupBy(score_out_of_fold("statistics", "fold")).agg(
        F.sum("label"), F.count("*")
    )
    scores, label_sums, counts = np.transpose(
        sorted(bins.collect()) or [(prior, prior, 1)]
    )
    return scores, fit_isotonic_regression(label_sums, counts)
