"""Document quality scoring with kernel ridge regression over text statistics, trained on labelled documents.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces
to a fixed-size linear system whose terms are summed independently per partition. Isotonic regression
of the labels on leave-one-out scores then calibrates the ridge scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, stddev_pop

from curbside.llm.frames import map_batches, pack_rows, unpack_rows, workspace
from curbside.llm.text_arrays import (
    character_table,
    code_points,
    map_texts,
    positions_to_text_indices,
    runs,
    span_hasher,
)

# Order matters: each character is assigned to the last class that matches it.
CHARACTER_CLASSES = {
    "symbol": r"[\s\S]",
    "space": r"\s",
    "letter": r"[\p{L}\p{M}]",
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "stop": r"[.,;:?。、，]",
}

STATISTICS = (
    *(f"{class_name}_share" for class_name in CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "doubled_word_share",
    "log_words_per_line",
)

# For calibration, ridge scores are clipped to this range and grouped into equal-width bins.
CALIBRATION_BINS = 2000
LOWEST_SCORE, HIGHEST_SCORE = -0.5, 1.5

_EQUATIONS_SCHEMA = "row long, terms array<double>"


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, with an added intercept column."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.hstack([cosine_features, np.ones((len(statistics), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over `features`, with a calibration curve from ridge scores (`knots`) to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`. Other labels are ignored.

    `bandwidth` is the kernel width in standard deviations of each statistic. Multiple labels for
    a document are averaged. If there are no labelled documents, every text scores 0.5.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    with workspace(docs.sparkSession) as stage:
        doc_statistics = docs.select(
            "doc_id", text_statistics(col("text")).alias("statistics")
        )
        examples = stage(
            doc_statistics.join(stage(targets), "doc_id").select("statistics", "target")
        )
        stddevs = examples.agg(
            *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
        ).first()
        length_scales = bandwidth * np.array(
            [max(round(stddev or 0, 6), 0.01) for stddev in stddevs]
        )
        features = FourierFeatures.draw(length_scales, n_features, seed)

        gram, moments = _normal_equations(examples, features)
        inverse = _ridge_inverse(gram, penalty)
        weights = inverse @ moments
        score_held_out = partial(
            _leave_one_out_scores, features=features, weights=weights, inverse=inverse
        )
        knots, probabilities = _calibrate(
            map_batches(examples, score_held_out, "score double, target double")
        )
    return QualityModel(features, weights, knots, probabilities)


def quality(model: QualityModel, text: Column) -> Column:
    """Predict the probability that the full text would be labelled 1. Null is scored as an empty text."""
    return map_texts(
        lambda texts: model(_compute_statistics(texts)).round(9), pa.float64(), text
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the `doc_id` and quality `score` of each row."""
    return docs.select("doc_id", quality(model, col("text")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the documents with a quality score of at least `min_score`."""
    return unpack_rows(
        pack_rows(docs, quality(model, col("text")).alias("score")).filter(
            col("score") >= min_score
        )
    )


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` over the full text as an array column. All values are 0 for a null or empty text."""
    return map_texts(
        lambda texts: _compute_statistics(texts).tolist(), pa.list_(pa.float64()), text
    )


def isotonic_fit(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to the weighted `means` using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights, strict=True):
        total, length = mean * weight, 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            previous = pools.pop()
            total, weight, length = (
                total + previous[0],
                weight + previous[1],
                length + previous[2],
            )
        pools.append((total, weight, length))
    return np.array(
        [total / weight for total, weight, length in pools for _ in range(length)]
    )


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    codes, text_starts = code_points(texts)
    class_ids = _character_class_table().take(codes)
    starts, ends = runs(class_ids != list(CHARACTER_CLASSES).index("space"))
    text_ids = positions_to_text_indices(starts, text_starts)
    hashes = span_hasher(codes)(starts, ends)

    def count_characters(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, text_starts, dtype=np.int32)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[: len(mask)][mask], minlength=len(texts))

    def count_distinct(values: np.ndarray, value_text_ids: np.ndarray) -> np.ndarray:
        packed_keys = np.sort(value_text_ids << 40 | values >> 24 & (1 << 40) - 1)
        return np.bincount(
            packed_keys[np.diff(packed_keys, prepend=-1) != 0] >> 40,
            minlength=len(texts),
        )

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    class_counts = {
        name: count_characters(class_ids == class_id)
        for class_id, name in enumerate(CHARACTER_CLASSES)
    }
    class_counts["space"] -= 1
    n_chars = sum(class_counts.values())
    n_words = np.bincount(text_ids, minlength=len(texts))
    has_trigram = text_ids[:-2] == text_ids[2:]
    trigrams = (hashes[:-2] * 1_000_003 + hashes[1:-1]) * 1_000_003 + hashes[2:]
    repeated_trigrams = count_words(has_trigram) - count_distinct(
        trigrams[has_trigram], text_ids[:-2][has_trigram]
    )
    return np.column_stack(
        [
            *(safe_ratio(count, n_chars) for count in class_counts.values()),
            np.log1p(n_words),
            np.log1p(safe_ratio(n_chars - class_counts["space"], n_words)),
            safe_ratio(count_words(ends - starts <= 3), n_words),
            safe_ratio(count_distinct(hashes, text_ids), n_words),
            safe_ratio(n_words - repeated_trigrams, n_words),
            safe_ratio(
                count_words(
                    (hashes[:-1] == hashes[1:]) & (text_ids[:-1] == text_ids[1:])
                ),
                n_words,
            ),
            np.log1p(safe_ratio(n_words, count_characters(codes == ord("\n")))),
        ]
    )


@cache
def _character_class_table() -> np.ndarray:
    class_masks = [character_table(pattern) for pattern in CHARACTER_CLASSES.values()]
    return np.select(class_masks[::-1], range(len(class_masks))[::-1]).astype(np.uint8)


def _featurize_batch(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["target"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Executors reduce the partial sums by matrix row, so the driver collects only one matrix."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sum(
            z.T @ np.column_stack([z, y])
            for z, y in (_featurize_batch(batch, features) for batch in batches)
        )
        if np.ndim(terms):
            yield pa.record_batch({"row": np.arange(len(terms)), "terms": list(terms)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row, terms in zip(
                batch["row"].to_pylist(), batch["terms"].to_numpy(False), strict=True
            ):
                sums[row] = sums.get(row, 0) + terms
        if sums:
            yield pa.record_batch({"row": list(sums), "terms": list(sums.values())})

    size = len(features.phases) + 1
    augmented_matrix = np.zeros((size, size + 1))
    partial_sums = map_batches(examples, sum_partition, _EQUATIONS_SCHEMA)
    for row, terms in map_batches(
        partial_sums.repartition("row"), merge_partial_sums, _EQUATIONS_SCHEMA
    ).collect():
        augmented_matrix[row] = terms
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Invert Z'Z + penalty * I by eigendecomposition.

    Avoids `np.linalg.inv`: OpenBLAS's threaded LU can hang in a process that has forked, as PySpark does at startup.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + penalty) @ eigenvectors.T


def _leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the leave-one-out score of each example, using the closed form for ridge regression."""
    for batch in batches:
        z, y = _featurize_batch(batch, features)
        leverage = (z @ inverse * z).sum(axis=1)
        yield pa.record_batch(
            {"score": (z @ weights - leverage * y) / (1 - leverage), "target": y}
        )


def _calibrate(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    bin_width = (HIGHEST_SCORE - LOWEST_SCORE) / CALIBRATION_BINS
    clipped_score = least(greatest("score", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    bins = sorted(
        scores.groupBy(F.round(clipped_score / bin_width))
        .agg(avg("target"), F.count("*"))
        .collect()
    )
    bin_indices, means, counts = np.array(bins or [(0, 0.5, 1)], float).T
    return bin_indices * bin_width, isotonic_fit(means, counts)
