"""Score text quality by comparing compressed sizes under dictionaries of good and bad text.

A text's margin is the number of bytes the good Zstandard dictionary saves over the bad one, per
input byte. Isotonic regression calibrates it to a probability. Texts are compressed in short chunks,
because back-references within a long chunk would outweigh the effect of the dictionaries.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunledger.llm import arrays, labelled
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import Batches

CHUNK_BYTES = 1024
COMPRESSION_LEVEL = 3
# Weight of the uncalibrated margin in the score, to break ties where the calibration curve is flat.
TILT = 1e-3

# Zstandard's COVER trainer selects segments of k bytes, scored by their substrings of d bytes.
_COVER_PARAMS = {"k": 256, "d": 8, "split_point": 1.0}
_MIN_TRAINING_BYTES = 8 * CHUNK_BYTES


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries for good and bad text. A class with no text gets an empty one."""

    good: bytes
    bad: bytes

    @classmethod
    def of(
        cls, texts: pa.Array, is_good: np.ndarray, dictionary_bytes: int
    ) -> "Dictionaries":
        texts_by_class = (
            texts.filter(mask).to_pylist() for mask in (is_good, ~is_good)
        )
        return cls(
            *(
                _train_dictionary(examples, dictionary_bytes)
                for examples in texts_by_class
            )
        )


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and a piecewise-linear curve from ascending ``margins`` to P(good)."""

    dictionaries: Dictionaries
    margins: tuple[float, ...]
    chances: tuple[float, ...]


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 8 * 2**20,
    dictionary_bytes: int = 2**20,
    folds: int = 5,
) -> QualityModel:
    """Train the dictionaries from the documents' ``quality`` labels and calibrate the margin.

    Each class is randomly sampled down to at most ``max_documents`` distinct texts and
    ``max_bytes``. The curve is fitted to out-of-fold margins from ``folds``-fold cross-validation,
    with classes weighted by their frequency among all labelled texts. Null labels are ignored, and a
    document with several labels is good if any is positive. If either class has no examples, every
    text gets the same score, which is 0.5 when there are no labels at all.
    """
    if folds < 2 or dictionary_bytes < CHUNK_BYTES:
        raise ValueError(
            f"folds must be at least 2, and dictionary_bytes at least {CHUNK_BYTES}"
        )
    sample = labelled.sample(
        _select_binary_texts(documents), labels, "quality", max_documents, max_bytes
    )
    texts = sample.rows["text"].combine_chunks()
    is_good = sample.rows["label"].to_numpy()
    n_bad = sample.available[False]
    n_good = sample.available[True]
    if is_good.all() or not is_good.any():
        return QualityModel(
            Dictionaries(b"", b""), (0.0,), ((n_good + 1) / (n_good + n_bad + 2),)
        )

    fold_ids = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % folds
    margins = np.zeros(len(texts))

    def score_held_out_fold(fold: int) -> None:
        is_train = fold_ids != fold
        dictionaries = Dictionaries.of(
            texts.filter(is_train), is_good[is_train], dictionary_bytes
        )
        margins[~is_train] = _CompressionScorer(dictionaries).margins(
            texts.filter(~is_train)
        )

    with ThreadPoolExecutor(folds) as pool:
        list(pool.map(score_held_out_fold, range(folds)))
    weights = np.where(is_good, n_good / is_good.sum(), n_bad / (~is_good).sum())
    curve = fit_isotonic_calibration(margins, is_good, weights)
    return QualityModel(Dictionaries.of(texts, is_good, dictionary_bytes), *curve)


def score(
    documents: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, margin, score`` for every document. An empty text has a margin of 0.

    Long texts are scored in full, and a task only needs memory for the text and the dictionaries.
    No shuffle is needed.
    """
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        vars(model.dictionaries)
    )
    curve = model.margins, model.chances

    def score_partition(batches: Batches) -> Batches:
        scorer = _CompressionScorer(Dictionaries(**broadcast_dictionaries.value))
        for batch in arrays.slices(batches):
            margins = scorer.margins(batch["text"])
            scores = (1 - TILT) * np.interp(margins, *curve) + TILT * (
                1 + np.tanh(margins)
            ) / 2
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "margin": margins, "score": scores}
            )

    texts = _select_binary_texts(documents, id_col, text_col)
    return texts.mapInArrow(score_partition, "doc_id long, margin double, score double")


def fit_isotonic_calibration(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic curve with the pool-adjacent-violators algorithm and return its knots.

    A logistic curve fits poorly: repetitive junk benefits from neither dictionary and clusters at a
    margin of 0. Labels are Laplace-smoothed, so no probability is exactly 0 or 1.
    """
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    values, codes = np.unique(values, return_inverse=True)
    pools = []
    totals = np.bincount(codes, weights * targets)
    for upper, weight, total in zip(values, np.bincount(codes, weights), totals):
        lower = upper
        while pools and pools[-1][3] * weight >= total * pools[-1][2] * (1 - 1e-9):
            lower, _, prev_weight, prev_total = pools.pop()
            weight, total = weight + prev_weight, total + prev_total
        pools.append((lower, upper, weight, total))
    knots = {
        float(bound): float(total / weight)
        for *bounds, weight, total in pools
        for bound in bounds
    }
    return tuple(knots), tuple(knots.values())


class _CompressionScorer:
    """Compute compression margins, loading each dictionary only once."""

    def __init__(self, dictionaries: Dictionaries):
        self._good, self._bad = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (dictionaries.good, dictionaries.bad)
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten_texts(texts)
        views = [data.data[start:stop] for start, stop in zip(offsets, offsets[1:])]
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(len(compress(chunk)) for chunk in _iter_chunks(text))
                    for text in views
                ]
            )
            for compress in (self._good, self._bad)
        )
        return (bad_sizes - good_sizes) / np.maximum(np.diff(offsets), 1)


def _select_binary_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    return select_texts(documents, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )


def _iter_chunks(text: Sequence[int]) -> Iterator[Sequence[int]]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def _train_dictionary(texts: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a dictionary of at most ``dictionary_bytes``, or use the raw text if there is too little."""
    if sum(map(len, texts)) < _MIN_TRAINING_BYTES:
        return b"".join(texts)[:dictionary_bytes]
    chunks = [chunk for text in texts for chunk in _iter_chunks(text)]
    return zstandard.train_dictionary(
        dictionary_bytes, chunks, level=COMPRESSION_LEVEL, **_COVER_PARAMS
    ).as_bytes()
