"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a
licence family or ``unknown``. Web text has one paragraph per line, while licence files hard-wrap
paragraphs and separate them with blank lines, so both layouts are classified. The scan uses only
built-in SQL functions and shuffles only in-vocabulary n-grams. The vocabulary comes from the
built-in examples, which bounds the size of every broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    lit,
    lower,
    min_by,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
)

from sunledger.llm import license_texts
from sunledger.llm.corpus import sample_documents, select_texts
from sunledger.llm.license_texts import PROPRIETARY, UNKNOWN
from sunledger.workspace import create_small_df

# N-grams made up entirely of these words carry no licence signal.
_STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with".split()
)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_PARAGRAPH_SEPARATOR_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_MID_SENTENCE_PATTERN = r"^\P{L}*\p{Ll}"
_PARAGRAPH_KEY = ["doc_id", "paragraph", "line"]
_NUM_FOLDS = 5


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier with one weight per n-gram and family. The first family is ``unknown``.

    Each template is a tuple of (family, n-grams of one wording, required n-grams).
    """

    families: list[str]
    weights: dict[str, list[float]]
    biases: list[float]
    templates: list[tuple[str, list[str], list[str]]]


def train(
    spark: SparkSession,
    background: DataFrame | None = None,
    max_background: int = 200,
    max_background_examples: int = 1000,
) -> LicenseModel:
    """Fit the classifier on the built-in examples.

    Up to ``max_background`` documents of any length are sampled from ``background``, contributing
    up to ``max_background_examples`` distinct paragraphs. These become additional ``unknown``
    examples unless they contain all required n-grams of a template. One fifth of the examples is
    held out to calibrate probabilities with temperature scaling and a bias shift for ``unknown``.
    """
    labels, texts = zip(*license_texts.generate_examples())
    examples = list(zip(labels, _build_ngram_sets(spark, texts)))
    labels, *template_texts = zip(*license_texts.templates())
    templates = list(
        zip(labels, *(_build_ngram_sets(spark, texts) for texts in template_texts))
    )
    vocabulary = sorted(
        {gram for _, grams, *_ in examples + templates for gram in grams}
    )
    if background is not None:
        negatives = _collect_known_ngrams(
            _split_paragraphs(
                sample_documents(select_texts(background), max_background)
            ),
            vocabulary,
        )
        negatives = negatives.select(array_sort("grams").alias("grams")).distinct()
        examples += [
            (UNKNOWN, grams)
            for (grams,) in negatives.orderBy(F.hash("grams"), "grams").take(
                max_background_examples
            )
            if not any(set(required).issubset(grams) for *_, required in templates)
        ]

    families = [UNKNOWN, *sorted(set(labels))]
    rows = [(families.index(family), grams) for family, grams in examples]
    vectorize = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features"
    ).transform
    training = [row for i, row in enumerate(rows) if i % _NUM_FOLDS]
    training = vectorize(
        create_small_df(spark, training, "label int, grams array<string>")
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, maxIter=40, standardization=False
    ).fit(training.coalesce(1))
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T))
    biases = lr_model.interceptVector.toArray()

    labels, gram_sets = zip(*rows[::_NUM_FOLDS])
    logits = np.array(
        [sum((weights[gram] for gram in grams), biases) for grams in gram_sets]
    )
    temperature, shift = _calibrate(logits, np.array(labels))
    biases = biases / temperature + shift * (np.arange(len(families)) == 0)
    weights = {gram: (row / temperature).tolist() for gram, row in weights.items()}
    return LicenseModel(families, weights, biases.tolist(), templates)


def classify_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id, paragraph, line, family, probability, similarity, confirmed`` per notice.

    Paragraphs are delimited by lines with no words. Paragraphs and lines are numbered from 0. Each
    line is classified separately, and a multi-line paragraph is also classified as a whole, with a
    null ``line``. A continuation line that starts in lower case may follow a negation, so it is
    only scored as part of its paragraph. Text for which no family reaches ``min_probability`` is
    treated as unknown and dropped. ``similarity`` is the highest fraction of a template's n-grams
    found in the text, across the family's templates. A template scores 0 if any of its required
    n-grams is missing.
    """
    spark = documents.sparkSession
    weights = create_small_df(
        spark, list(model.weights.items()), "gram string, weights array<double>"
    )
    template_schema = "family string, wording array<string>, needed array<string>"
    templates = create_small_df(spark, model.templates, template_schema)
    logits = (F.sum(col("weights")[k]) + bias for k, bias in enumerate(model.biases))
    scored = (
        _collect_known_ngrams(
            _split_paragraphs(select_texts(documents)), list(model.weights)
        )
        .select(*_PARAGRAPH_KEY, explode_outer("grams").alias("gram"))
        .join(broadcast(weights), "gram")
        .groupBy(_PARAGRAPH_KEY)
        .agg(array(*logits).alias("logits"), collect_list("gram").alias("grams"))
        .withColumn("best", array_max("logits"))
    )
    softmax = "1 / aggregate(logits, 0D, (sum, logit) -> sum + exp(logit - best))"
    predicted = scored.select(
        *_PARAGRAPH_KEY,
        "grams",
        lit(model.families)[expr("array_position(logits, best) - 1")].alias("family"),
        expr(softmax).alias("probability"),
    )
    containment = "size(array_intersect(grams, wording)) / size(wording)"
    similarity = expr(
        f"max(if(size(array_except(needed, grams)) = 0, {containment}, 0D))"
    )
    return (
        predicted.filter(col("probability") >= min_probability)
        .join(broadcast(templates), "family")
        .groupBy(*_PARAGRAPH_KEY, "family", "probability")
        .agg(similarity.alias("similarity"))
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licenses(documents: DataFrame, model: LicenseModel, **thresholds) -> DataFrame:
    """Return ``doc_id, family, probability, families, notices`` for every document.

    ``family`` comes from the first confirmed licence grant. Licence files often reserve all rights
    before granting some, so ``proprietary`` applies only when there is no grant. A document with no
    confirmed notice, such as an empty one, is ``unknown`` with a null probability. ``families``
    lists all confirmed families, and ``notices`` holds the rows from ``classify_paragraphs``, to
    which ``thresholds`` is forwarded.
    """
    notices = classify_paragraphs(documents, model, **thresholds)
    notice = struct(
        "paragraph", "line", "family", "probability", "similarity", "confirmed"
    )
    confirmed = col("confirmed")
    precedence = struct(col("family") == PROPRIETARY, "paragraph", "line")
    doc_licenses = notices.groupBy("doc_id").agg(
        min_by(notice, when(confirmed, precedence)).alias("ruling"),
        array_sort(collect_set(when(confirmed, col("family")))).alias("families"),
        sort_array(collect_list(notice)).alias("notices"),
    )
    return (
        select_texts(documents)
        .join(doc_licenses, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"nvl(ruling.family, '{UNKNOWN}') AS family",
            "ruling.probability AS probability",
            "nvl(families, array()) AS families",
            "nvl(notices, array()) AS notices",
        )
    )


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    """Return one row per multi-line paragraph and one per line that does not start mid-sentence."""
    # posexplode_outer stops Spark from evaluating the split again to filter out empty arrays.
    paragraphs = posexplode_outer(split("text", _PARAGRAPH_SEPARATOR_PATTERN)).alias(
        "paragraph", "text"
    )
    parts = "concat(array(if(size(lines) > 1, text, NULL)), lines)"
    return (
        texts.select("doc_id", paragraphs)
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "doc_id", "paragraph", f"posexplode_outer({parts}) AS (place, part)"
        )
        .filter((col("place") <= 1) | ~col("part").rlike(_MID_SENTENCE_PATTERN))
        .selectExpr(
            "doc_id", "paragraph", "nullif(place, 0) - 1 AS line", "part AS text"
        )
    )


def _explode_ngrams(
    paragraphs: DataFrame, first_words: set[str] | None = None
) -> DataFrame:
    """Return one row per unigram and bigram, optionally only those starting in ``first_words``."""
    words = paragraphs.select(
        *_PARAGRAPH_KEY, split(lower("text"), _WORD_SEPARATOR_PATTERN).alias("words")
    )
    words = words.select("*", posexplode_outer("words").alias("place", "word"))
    if first_words is not None:
        words = words.filter(col("word").isin(sorted(first_words)))
    bigram = "concat(word, ' ', nullif(get(words, place + 1), ''))"
    grams = f"explode(array(word, {bigram})) AS gram"
    return words.filter("word <> ''").selectExpr(*_PARAGRAPH_KEY, grams)


def _collect_known_ngrams(paragraphs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Collect each paragraph's distinct in-vocabulary ``grams``, dropping paragraphs with none."""
    grams = _explode_ngrams(paragraphs, {gram.split()[0] for gram in vocabulary})
    known_grams = grams.filter(col("gram").isin(vocabulary))
    return known_grams.groupBy(_PARAGRAPH_KEY).agg(collect_set("gram").alias("grams"))


def _is_informative(gram: str) -> bool:
    words = gram.split()
    return not _STOP_WORDS.issuperset(words) and not any(map(str.isdigit, words))


def _build_ngram_sets(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    """Return each built-in text's sorted informative n-grams, tokenised as in the scan."""
    rows = [(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)]
    grams = _explode_ngrams(
        create_small_df(
            spark, rows, "doc_id long, paragraph int, line int, text string"
        )
    )
    grams_by_doc = dict(grams.groupBy("doc_id").agg(collect_set("gram")).collect())
    return [
        sorted(filter(_is_informative, grams_by_doc[doc_id]))
        for doc_id in range(len(texts))
    ]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` bias shift that minimise held-out log loss."""
    unknown_mask = np.arange(logits.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0] + params[1] * unknown_mask
        return np.mean(
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        )

    return min(product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 25)), key=log_loss)
