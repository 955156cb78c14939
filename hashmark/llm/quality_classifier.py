"""Score text quality with regularised quadratic discriminant analysis.

Good and bad texts are each modelled as a Gaussian over 12 text statistics, with covariance
shrinkage as in Friedman, "Regularized discriminant analysis", 1989. The score is the posterior
probability that a text is good.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hashmark.llm.batches import (
    to_bytes_and_offsets,
    count_by_segment,
    sorted_distinct,
    split_words,
    slice_text_batches,
)
from hashmark.llm.texts import DOC_ID, select_id_and_text
from hashmark.operators.frames import aggregate, require_columns

_PUNCTUATION = ".,;:?'\"()-"
# Byte values in each character class. Non-ASCII characters are counted by their UTF-8 lead byte.
_CHAR_CLASS_BYTES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION.encode(),
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION.encode()),
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = (
    *("n_words", "word_length", *_CHAR_CLASS_BYTES),
    *("short_words", "stutters", "reused_words", "reused_pairs"),
)
_MAX_SHORT_WORD_LENGTH = 3
_MIN_VARIANCE = 1e-9


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute each text's `STATISTICS`, applying log1p to sizes and arcsine-sqrt to ratios."""
    data, byte_offsets = to_bytes_and_offsets(texts)
    byte_to_class = np.zeros(256, "uint8")
    for class_id, class_bytes in enumerate(_CHAR_CLASS_BYTES.values(), start=1):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[data]
    class_counts = [
        count_by_segment(classes == n + 1, byte_offsets)
        for n in range(len(_CHAR_CLASS_BYTES))
    ]

    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy().astype("int64")
    n_words = np.diff(offsets)
    lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    word_chars = np.diff(np.concatenate([[0], np.cumsum(lengths)])[offsets])

    def count_repeats(ids: np.ndarray) -> tuple[int, int, int]:
        bigrams = ids[1:] << 32 | ids[:-1]
        duplicate_words, duplicate_bigrams = (
            len(x) - len(sorted_distinct(x)) for x in (ids, bigrams)
        )
        return np.count_nonzero(ids[1:] == ids[:-1]), duplicate_words, duplicate_bigrams

    repeat_counts = [
        count_repeats(word_ids[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    word_counts = np.column_stack(
        [count_by_segment(lengths <= _MAX_SHORT_WORD_LENGTH, offsets), repeat_counts]
    )
    char_denom = pc.utf8_length(texts).to_numpy().clip(1)
    word_denom = n_words.clip(1)
    ratios = np.hstack(
        [(np.array(class_counts) / char_denom).T, word_counts / word_denom[:, None]]
    )
    sizes = np.column_stack([n_words, word_chars / word_denom])
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


def _as_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `statistics` feature vector, computed from its text alone.

    A null or empty text has all-zero statistics, and long texts are processed in full. Rows with
    null or duplicate ids are all kept. Other columns are ignored. Empty input gives an empty
    result.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets = np.arange(len(batch) + 1) * len(STATISTICS)
            statistics = pa.ListArray.from_arrays(
                offsets, _compute_statistics(batch["text"]).ravel()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return select_id_and_text(docs).mapInArrow(
        extract_features, "doc_id bigint, statistics array<double>"
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the vectors [1, *statistics] for each of the labels 0 and 1."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.insert(_as_matrix(batch["statistics"]), 0, 1, axis=1)
            class_matrices = (
                design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
            )
            sums = np.ravel([matrix.T @ matrix for matrix in class_matrices])
            yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    partial_moments = examples.drop("doc_id").mapInArrow(
        compute_partial_moments, "place bigint, total double"
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_idx, total in aggregate(
        partial_moments, ["place"], total="sum(total)"
    ).collect():
        moments.flat[flat_idx] = total
    return moments


@dataclass(frozen=True, eq=False)
class Gaussian:
    """A class's mean and the lower Cholesky factor of its covariance, computed once at fit time."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(squared Mahalanobis distance + logdet) / 2."""
        whitened = (features - self.mean).T.copy()
        for k, factor_row in enumerate(self.factor):
            whitened[k] = (whitened[k] - factor_row[:k] @ whitened[:k]) / factor_row[k]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with one Gaussian per class and the prior log-odds of a good text."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> "QualityModel":
        """Fit on the rows of `text_statistics` that have a `label` of 0 or 1, joined on `doc_id`.

        Each class covariance is shrunk by `pooling` towards the pooled covariance, and then by
        `shrinkage` towards the diagonal of overall variances. Null and other labels are ignored,
        labels are deduplicated, and a document with both labels counts for both classes. If either
        class has no examples, every score is the fraction of good examples with add-one smoothing.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1].")
        require_columns(labels, ["doc_id", "label"])
        valid_labels = labels.selectExpr(DOC_ID, "double(label) AS label").filter(
            "label IN (0, 1)"
        )
        moments = _compute_class_moments(
            statistics.join(valid_labels.distinct(), "doc_id")
        )
        counts = moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian(
                np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            )
            return cls(standard_normal, standard_normal, prior)

        def compute_mean_and_covariance(
            sums: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            mean = sums[0, 1:] / sums[0, 0]
            return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

        means, covariances = zip(*map(compute_mean_and_covariance, moments))
        pooled_covariance = np.average(covariances, axis=0, weights=counts)
        variances = (
            np.diag(compute_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
        )

        def build_gaussian(mean: np.ndarray, class_covariance: np.ndarray) -> Gaussian:
            blended = (1 - pooling) * class_covariance + pooling * pooled_covariance
            covariance = (1 - shrinkage) * blended + shrinkage * np.diag(variances)
            return Gaussian(mean, np.linalg.cholesky(covariance))

        return cls(*map(build_gaussian, means, covariances), prior)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return the `doc_id` and a `score` from 0 to 1 for each row of `text_statistics`."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            features = _as_matrix(batch)
            log_likelihood_ratio = self.good.log_density(
                features
            ) - self.bad.log_density(features)
            log_odds = self.prior_log_odds + log_likelihood_ratio
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return statistics.select(
            "doc_id", predict_probability("statistics").alias("score")
        )
