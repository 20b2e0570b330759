"""Probability that a text is toxic, by logistic regression over hashed words and word pairs.

The weights are learned with follow-the-regularised-leader: each feature has its own
learning rate, which falls as the feature collects gradients, and a feature whose
evidence stays under a bound weighs exactly nothing.  The few weights left travel with
the task code, so scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm.shared import id_fold, map_batches, read_table
from campflow.llm.words import mix, word_hashes

MAX_TRAINING_TEXTS = 6000
MAX_TRAINING_CHARS = 20_000
HELD_OUT_FOLDS = 5
TOXIC_SCORE = 0.5

BITS = 22  # features share 2 ** BITS weights
SLICE = 1 << 22  # characters of text whose features are in memory at once

_ENDING = re.compile(r"(?<=[^ \t-\r]{5})[^ \t-\r]+")
# ASCII punctuation ends a word.
_TO_BLANK = bytes(32 if b < 128 and not chr(b).isalnum() and b > 32 else b for b in range(256))


@dataclass
class ToxicityModel:
    """Features that have a weight, in ascending order, with their weights."""

    features: np.ndarray
    weights: np.ndarray
    offset: float


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of whole texts, and the number of them for each text.

    Features are single words, their stems (the first five characters), pairs of
    neighbours, and pairs with one word skipped, all in lower case and without ASCII
    punctuation.  Pairs stay within a text.
    """
    plain = [(t or "").encode("utf-8", "replace").translate(_TO_BLANK).decode() for t in texts]
    words, sizes = word_hashes(plain)
    stems, _ = word_hashes([_ENDING.sub("", t) for t in plain])
    text = np.repeat(np.arange(len(texts)), sizes)
    found, owner = [words, mix(stems)], [text, text]
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap] if len(text) > gap else np.empty(0, bool)
        pairs = mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]) if len(text) > gap else np.empty(0, np.uint64)
        found.append(pairs[inside])
        owner.append(text[gap:][inside])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found)[order] >> np.uint64(64 - BITS)).astype(np.int64), np.bincount(owner, minlength=len(texts))


def learn_weights(texts: list[str | None], labels: list[int], alpha: float = 1.0, beta: float = 1.0,
                  l1: float = 8.0, l2: float = 0.1, epochs: int = 15, min_texts: int = 5,
                  toxic_weight: float = 2.0) -> ToxicityModel:
    """FTRL-proximal passes over the texts, in an order that depends on their number only.

    A feature counts once for each text that holds it; those in fewer than ``min_texts``
    texts stay without a weight, or passes would learn single texts by heart.  A toxic
    text, being the rarer kind, counts ``toxic_weight`` times.  Without both labels, the model
    gives every text the labels' mean (0.5 without any label).
    """
    share = (sum(labels) + 1) / (len(labels) + 2)
    offset = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), offset)
    features, sizes = text_features(texts)
    rows = [np.unique(f) for f in np.split(features, np.cumsum(sizes)[:-1])]
    common = np.bincount(np.concatenate(rows), minlength=1 << BITS) >= min_texts
    rows = [r[common[r]] for r in rows]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at = rows[i]
            rate = (beta + np.sqrt(n[at])) / alpha
            w = np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / (rate + l2), 0)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + offset, -30, 30))) - labels[i]
            gradient *= toxic_weight if labels[i] else 1
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
            offset -= 0.02 * gradient
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept, (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2), offset)


def toxic_scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Probability of each whole text; texts without words get the model's offset alone."""
    sums = np.empty(len(texts))
    start = size = 0
    for end in range(1, len(texts) + 1):
        size += len(texts[end - 1] or "")
        if size >= SLICE or end == len(texts):
            features, sizes = text_features(texts[start:end])
            place = np.searchsorted(model.features, features)
            place[place == len(model.features)] = 0
            hit = np.flatnonzero(model.features[place] == features) if len(model.features) else np.empty(0, np.int64)
            # Each feature of a text counts once, however often the text holds it.
            owner = np.searchsorted(np.cumsum(sizes), hit, side="right")
            pairs = np.unique(owner * max(1, len(model.features)) + place[hit])
            owner, place = np.divmod(pairs, max(1, len(model.features)))
            sums[start:end] = np.bincount(owner, model.weights[place], end - start)
            start, size = end, 0
    return 1 / (1 + np.exp(-np.clip(sums + model.offset, -30, 30)))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS,
                       max_chars: int = MAX_TRAINING_CHARS) -> ToxicityModel:
    """Learn from at most ``max_texts`` labelled texts of at most ``max_chars`` characters.

    Rows whose id falls in fold 0 of ``HELD_OUT_FOLDS`` are never learned from.  The
    sample is the rows with the smallest id hashes, so reruns learn the same model.
    Null labels are skipped; of several labels of an id, the highest counts.
    """
    usable = (labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (id_fold("doc_id", HELD_OUT_FOLDS) != 0))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    texts = documents.select("doc_id", "text").where(F.length(F.coalesce("text", F.lit(""))) <= max_chars)
    rows = (texts.join(F.broadcast(usable), "doc_id").select("doc_id", "text", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_texts).collect())
    return learn_weights([r.text for r in rows], [r.label for r in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, toxic_score: float = TOXIC_SCORE) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    Null and empty texts get the score of a text without any known feature; equal texts get equal
    scores; repeated rows are scored each, and rows without an id aren't held out; an empty table
    gives none.
    """
    scored = map_batches(
        documents.select("doc_id", "text"),
        lambda b: {"doc_id": b["doc_id"], "score": toxic_scores(model, b["text"])},
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(id_fold("doc_id", HELD_OUT_FOLDS) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxic_score).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity_model(documents, read_table(spark, data_dir, "labels")))
