"""Scoring documents for toxicity with a recurrent network over overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.gated_network import Vocabulary, train, vocabulary_of, window_logits
from trailhead.llm.shared_files import table
from trailhead.llm.word_hashes import SPACE, hashed_words

WINDOW_WORDS = 96
#: Words from one window's start to the next; neighbours overlap by the rest.
STRIDE = 72
#: Documents of each label that the network is fitted on, at most.
TRAINING_DOCUMENTS = 2_000
#: Windows of one training document, at most.
TRAINING_WINDOWS = 4
EPOCHS = 4
#: Training steps at least; a small sample is read more often.
TRAINING_STEPS = 160
BATCH_WINDOWS = 96
TOXIC_SCORE = 0.7

#: White space and ASCII punctuation.
BETWEEN = SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class WindowedTexts(NamedTuple):
    """Windows of a block of texts: indexes into ``vocabulary``, -1 after the end, and each one's text."""

    vocabulary: Vocabulary
    windows: np.ndarray
    text: np.ndarray


class Model(NamedTuple):
    """The network's parameters, and the weights of a document's mean and greatest logit and of 1."""

    parameters: dict[str, np.ndarray]
    document: np.ndarray


def windowed(texts: pa.Array) -> Iterator[WindowedTexts]:
    """All windows of all ``texts``; the last of each text ends with it, so only texts shorter than a window leave room."""
    for words in hashed_words(texts, lower=True, between=BETWEEN):
        sizes = np.diff(words.first)
        many = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW_WORDS) // STRIDE)), 0)
        text = np.repeat(np.arange(len(sizes)), many)
        number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
        start = np.minimum(number * STRIDE, np.maximum(sizes[text] - WINDOW_WORDS, 0))
        place = start[:, None] + np.arange(WINDOW_WORDS)
        _, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(where):
            continue
        inside = place < sizes[text][:, None]
        at = np.where(inside, words.first[text][:, None] + place, 0)
        windows = np.where(inside, inverse[at], -1).astype(np.int32)
        yield WindowedTexts(vocabulary_of(words, where), windows, words.first_text + text)


def document_features(parameters: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Mean and greatest window logit of each text, and 1; a text without words has zeros and 1."""
    total, many, most = np.zeros(len(texts)), np.zeros(len(texts)), np.full(len(texts), -np.inf)
    for block in windowed(texts):
        logits = window_logits(parameters, block.vocabulary, block.windows)
        total += np.bincount(block.text, logits, len(texts))
        many += np.bincount(block.text, minlength=len(texts))
        np.maximum.at(most, block.text, logits)
    return np.stack([total / np.maximum(many, 1), np.where(many > 0, most, 0), np.ones(len(texts))], axis=1)


def logistic_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly drawn to zero."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (labels - chance) - 0.1 * weights)
    return weights


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> Model:
    """Fits the network to windows of ``texts`` that carry their document's label, then the document's weights."""
    rng = np.random.default_rng(seed)
    vocabularies, windows, of, base = [], [], [], 0
    for block in windowed(texts):
        order = rng.permutation(len(block.windows))
        order = order[np.argsort(block.text[order], kind="stable")]
        text = block.text[order]
        first = np.searchsorted(text, text)
        chosen = order[(np.arange(len(order)) - first) < TRAINING_WINDOWS]
        rows = block.windows[chosen]
        # Short texts are repeated to fill their window.
        sizes = (rows >= 0).sum(axis=1)
        rows = np.take_along_axis(rows, np.arange(WINDOW_WORDS)[None] % sizes[:, None], axis=1)
        vocabularies.append(block.vocabulary)
        windows.append(rows + base)
        of.append(block.text[chosen])
        base += len(block.vocabulary.words)
    vocabulary = Vocabulary(*(np.concatenate(parts) for parts in zip(*vocabularies, strict=True)))
    rows = np.concatenate(windows)
    epochs = max(EPOCHS, -(-TRAINING_STEPS * BATCH_WINDOWS // len(rows)))
    parameters = train(vocabulary, rows, labels[np.concatenate(of)], epochs, BATCH_WINDOWS, seed=seed)
    return Model(parameters, logistic_weights(document_features(parameters, texts), labels))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of ids whose labels are kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``documents`` of each label, none of them held out, in an order given by their ids' hashes."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = usable.where("toxic = 1").orderBy(order, "doc_id").limit(documents)
    chosen = chosen.union(usable.where("toxic = 0").orderBy(order, "doc_id").limit(documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    return rows["text"].combine_chunks(), rows["toxic"].to_numpy().astype(np.float64)


def toxicity_scores(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, from all windows of each text.

    Null and empty texts get the score of a text whose windows say nothing. Without a model, for
    want of labelled rows of both kinds, every score is 0. A column named ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parameters, document = shared.value
        for batch in texts:
            logits = document_features(parameters, batch) @ document
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn("score", score(text_col))


def trained_model(docs: DataFrame, labels: DataFrame) -> Model | None:
    """The model fitted to the labelled rows of ``docs``; None unless both labels occur."""
    texts, toxic = training_sample(docs, labels)
    usable = sum(len(block.windows) for block in windowed(texts))
    return fit(texts, toxic) if usable and 0 < toxic.sum() < len(toxic) else None


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of the labels is held out to judge it."""
    docs = table(spark, folder, "documents")
    scored = toxicity_scores(docs.select("doc_id", "text"), trained_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
