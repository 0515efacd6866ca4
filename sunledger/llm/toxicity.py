"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its words and word prefixes, and the scores are combined
with noisy-OR. Training needs only document-level labels, but the model still identifies the
offending sentences. Sentences are scored independently, so clean text cannot dilute a toxic one.
A sentence with no matching features scores exactly 0, so length alone never makes a text toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from sunledger.llm import arrays, labelled
from sunledger.llm.arrays import Words
from sunledger.llm.corpus import select_texts
from sunledger.llm.parcels import Batches

_TRANSLATION_TABLE = arrays.make_translation_table(arrays.PUNCTUATION)
_IS_SPACE = np.isin(np.arange(256), list(arrays.WHITE_SPACE))
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_STEM_BYTES = range(4, 9)
_FILTER_SLOTS = 2**20
# Baseline log odds. Starting low makes several toxic words score more together than separately.
_BIAS = -5.0
# Noisy-OR leak: the probability of a toxic label that no sentence explains.
_LEAK_PROBABILITY = 0.02
_RARE_DOCUMENTS = 20
# The learning rate is halved when _STEPS_PER_CHECK steps reduce the loss by less than the fraction
# _MIN_GAIN. Training stops once the loss plateaus at the last learning rate.
_STEPS_PER_CHECK, _MIN_GAIN = 25, 2e-3
_LEARNING_RATES = (0.4, 0.2, 0.1, 0.05)
_SCORES_SCHEMA = (
    "doc_id long, score double,"
    " offending array<struct<start: long, stop: long, score: double, sentence: string>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights, which are non-negative so no word lowers a score."""

    features: np.ndarray
    weights: np.ndarray


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 10 * 2**20,
    penalty: float = 0.025,
) -> ToxicityModel:
    """Fit the model to document-level ``toxic`` labels.

    Each class is randomly sampled to at most ``max_documents`` distinct texts and ``max_bytes``,
    and the classes are weighted equally. Null labels are ignored, and a document with several
    labels is toxic if any of them is true. With no toxic examples, the model scores everything 0.
    ``penalty`` is the L1 regularisation strength, in nats per unit of weight.
    """
    texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return _learn(
        labelled.sample(texts, labels, "toxic", max_documents, max_bytes).rows, penalty
    )


def score(
    documents: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, score, offending`` for every document. Texts with no words score 0.

    ``offending`` lists the sentences that score at least 0.5, with their byte offsets. If only the
    combined score reaches that threshold, it lists the highest-scoring sentence. Spurious matches
    also accumulate, so use this list rather than ``score`` for book-length documents. Long texts
    are scored in full, in one-megabyte segments.
    """

    def score_batches(batches: Batches) -> Batches:
        finder = _FeatureFinder(model.features)
        for batch in arrays.slices(batches):
            sentences = _Sentences.of(batch["text"])
            weight_sums = np.zeros(len(sentences.owners))
            doc_indices = sentences.owners
            for hashes, sentence_indices in sentences.features():
                matches, feature_indices = finder.find(hashes)
                np.add.at(
                    weight_sums,
                    sentence_indices[matches],
                    model.weights[feature_indices],
                )
            hazards = _compute_hazards(weight_sums)
            scores = -np.expm1(
                -np.bincount(doc_indices, hazards, len(batch)).astype(float)
            )

            max_hazards = np.zeros(len(batch))
            np.maximum.at(max_hazards, doc_indices, hazards)
            thresholds = np.where(
                scores >= 0.5, np.minimum(max_hazards, np.log(2)), np.inf
            )
            flagged = np.flatnonzero(hazards >= thresholds[doc_indices])
            texts = sentences.texts.take(flagged)
            starts = sentences.starts[flagged]
            lengths = pc.binary_length(texts).to_numpy()
            offending = pa.StructArray.from_arrays(
                [starts, starts + lengths, -np.expm1(-hazards[flagged]), texts],
                ["start", "stop", "score", "sentence"],
            )
            list_offsets = np.searchsorted(
                doc_indices[flagged], np.arange(len(batch) + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "offending": pa.ListArray.from_arrays(list_offsets, offending),
                }
            )

    texts = select_texts(documents, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - score)`` for each sentence. These values are additive under noisy-OR."""
    return np.logaddexp(0, weight_sums + _BIAS) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class _Sentences:
    """Sentences with their document index (``owners``) and byte offset within it (``starts``).

    A sentence ends at a newline or at whitespace after ``.!?``, and may contain no words.
    """

    texts: pa.Array
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, documents: pa.Array) -> "_Sentences":
        (data, offsets), breaks = arrays.flatten_texts(documents), []
        for start, stop in arrays.iter_segment_bounds(data):
            spaces = start + np.flatnonzero(_IS_SPACE.take(data[start:stop]))
            sentence_ends = np.setdiff1d(
                spaces[_IS_SENTENCE_END.take(data[spaces - 1])], offsets
            )
            breaks += [sentence_ends + 1, spaces[data[spaces] == ord("\n")] + 1]
        bounds = np.union1d(np.concatenate(breaks), offsets)
        doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        texts = arrays.to_binary_array(data, bounds).view(pa.string())
        return cls(texts, doc_indices, bounds[:-1] - offsets[doc_indices])

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each segment's word and prefix hashes, along with their sentence indices."""
        data, bounds = arrays.flatten_texts(self.texts)
        for start, stop in arrays.iter_segment_bounds(data) if len(data) else ():
            first, last = np.searchsorted(bounds, (start + 1, stop))
            segment_texts = arrays.to_binary_array(
                data, bounds[first - 1 : last + 1].clip(start, stop)
            )
            words = Words.of(
                pc.utf8_lower(segment_texts.view(pa.string())), _TRANSLATION_TABLE
            )
            word_to_sentence = np.repeat(
                np.arange(first - 1, last), np.diff(words.first)
            )
            prefixes = arrays.sliding_int_view(words.data, "<u8")[words.starts[:-1]]
            hashes = [words.hashes()]
            sentence_indices = [word_to_sentence]
            lengths = words.lengths
            for prefix_length in _STEM_BYTES:
                longer_words = np.flatnonzero(lengths > prefix_length)
                hashes.append(
                    arrays.mix64(
                        (prefixes[longer_words] << (64 - 8 * prefix_length))
                        + prefix_length
                    )
                )
                sentence_indices.append(word_to_sentence[longer_words])
            yield np.concatenate(hashes), np.concatenate(sentence_indices)


class _FeatureFinder:
    def __init__(self, features: np.ndarray):
        self._features = features
        self._possible = np.zeros(_FILTER_SLOTS, bool)
        self._possible[features % _FILTER_SLOTS] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of hashes that match known features, and those features' indices."""
        candidates = np.flatnonzero(
            self._possible.take(hashes.view(np.int64) & (_FILTER_SLOTS - 1))
        )
        feature_indices = np.searchsorted(self._features, hashes[candidates])
        is_match = (
            self._features.take(feature_indices, mode="clip") == hashes[candidates]
        )
        return candidates[is_match], feature_indices[is_match]


def _learn(sample: pa.Table, penalty: float) -> ToxicityModel:
    is_toxic = sample["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))

    features = _select_candidate_features(sample)
    finder = _FeatureFinder(features)
    empty = np.zeros(0, int)
    rows = [empty]
    columns = [empty]
    doc_indices = []
    n_sentences = 0
    n_documents = 0
    for batch in arrays.slices(sample.to_batches()):
        sentences = _Sentences.of(batch["text"])
        for hashes, sentence_indices in sentences.features():
            matches, feature_indices = finder.find(hashes)
            rows.append(sentence_indices[matches] + n_sentences)
            columns.append(feature_indices)
        doc_indices.append(sentences.owners + n_documents)
        n_sentences = n_sentences + len(sentences.owners)
        n_documents = n_documents + len(batch)

    # Drop sentences with no features, since they always score 0.
    matched_sentences, rows = np.unique(np.concatenate(rows), return_inverse=True)
    sample_weights = np.where(is_toxic, 1, is_toxic.sum() / max((~is_toxic).sum(), 1))
    bags = _FeatureBags(
        rows,
        np.concatenate(columns),
        np.concatenate(doc_indices)[matched_sentences],
        is_toxic,
        sample_weights,
    )
    weights = _fit_weights(bags, len(features), penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _select_candidate_features(sample: pa.Table) -> np.ndarray:
    """Select features seen in two or more toxic documents and at most half as common in clean ones."""

    def count_document_frequencies(label: bool) -> tuple[np.ndarray, np.ndarray, int]:
        class_sample = sample.filter(pc.field("label") == label)
        occurrences = [np.zeros(0, np.uint64)]
        for batch in arrays.slices(class_sample.to_batches()):
            sentences = _Sentences.of(batch["text"])
            for hashes, sentence_indices in sentences.features():
                doc_hashes = arrays.mix64(sentences.owners)[sentence_indices]
                occurrences.append(
                    hashes[np.unique(hashes + doc_hashes, return_index=True)[1]]
                )
        return *np.unique(np.concatenate(occurrences), return_counts=True), sum(
            map(len, occurrences)
        )

    features, toxic_counts, toxic_total = count_document_frequencies(True)
    clean_features, clean_counts, clean_total = count_document_frequencies(False)
    aligned_clean_counts = np.zeros(len(features))
    _, toxic_indices, clean_indices = np.intersect1d(
        features, clean_features, True, True
    )
    aligned_clean_counts[toxic_indices] = clean_counts[clean_indices]
    return features[
        (toxic_counts >= 2)
        & (toxic_counts * clean_total >= 2 * aligned_clean_counts * toxic_total)
    ]


@dataclass(frozen=True)
class _FeatureBags:
    """Training data for multiple-instance learning, with one bag of sentences per document.

    ``sentences`` and ``features`` hold one index pair per feature occurrence, and ``owners`` maps
    sentences to documents. ``toxic`` and ``importance`` are the document labels and sample weights.
    """

    sentences: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    toxic: np.ndarray
    importance: np.ndarray

    def loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted log loss and its gradient."""
        weight_sums = np.bincount(
            self.sentences, weights[self.features], len(self.owners)
        )
        doc_hazards = (
            np.bincount(self.owners, _compute_hazards(weight_sums), len(self.toxic))
            + _LEAK_PROBABILITY
        )
        probabilities = -np.expm1(-doc_hazards)
        loss = self.importance @ np.where(
            self.toxic, -np.log(probabilities), doc_hazards
        )
        doc_gradients = self.importance * np.where(self.toxic, 1 - 1 / probabilities, 1)
        sentence_gradients = doc_gradients[self.owners] / (
            1 + np.exp(-weight_sums - _BIAS)
        )
        return loss, np.bincount(
            self.features, sentence_gradients[self.sentences], len(weights)
        )


def _fit_weights(bags: _FeatureBags, n_features: int, penalty: float) -> np.ndarray:
    """Fit non-negative weights that maximise the L1-penalised likelihood, using projected Adam."""
    n_documents = len(bags.toxic)
    # Penalise rare features more heavily, as they are more likely to match the labels by chance.
    feature_indices = (
        np.unique(bags.features * n_documents + bags.owners[bags.sentences])
        // n_documents
    )
    doc_frequencies = np.maximum(np.bincount(feature_indices, minlength=n_features), 1)
    l1_penalties = penalty * (1 + _RARE_DOCUMENTS / doc_frequencies)
    (weights, first_moment, second_moment), steps = np.zeros((3, n_features)), count(1)
    for learning_rate in _LEARNING_RATES:
        loss = bags.loss(weights)[0] + l1_penalties @ weights
        previous_loss = np.inf
        while previous_loss - loss > _MIN_GAIN * (loss + 1):
            for step in islice(steps, _STEPS_PER_CHECK):
                gradient = bags.loss(weights)[1] + l1_penalties
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.05 * (gradient**2 - second_moment)
                update = (
                    learning_rate
                    * first_moment
                    / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.2)
                )
                weights = np.maximum(weights - update, 0)
            loss, previous_loss = bags.loss(weights)[0] + l1_penalties @ weights, loss
    return weights
