"""Toxicity scores on made-up texts: held-out accuracy, odd rows, and features against a plain version."""

import random
import re

import numpy as np
import pytest

from campflow.llm import toxicity
from campflow.llm.shared import id_fold

MADE_UP = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "or", "ust", "im", "ela")]


def made_up_texts(n, seed):
    """Texts of made-up words; every third one also holds words that only such texts have."""
    chance = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = chance.choices(MADE_UP, k=chance.randint(20, 200))
        if i % 3 == 0:
            for _ in range(3):
                words.insert(chance.randrange(len(words)), chance.choice(["Zorg!", "zorg", "vrekling,", "VREKLINGS"]))
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_features_are_words_stems_pairs_and_skipped_pairs():
    def distinct(text):
        return len(set(toxicity.text_features([text])[0].tolist()))

    assert distinct("a b c") == 3 + 3 + 2 + 1
    assert distinct("a b c") == distinct("A, b?? C.")
    features, sizes = toxicity.text_features(["one two three", None, "", "one"])
    assert sizes.tolist() == [9, 0, 0, 2] and set(features[9:]) <= set(features[:9])
    alone, _ = toxicity.text_features(["one"])
    assert alone.tolist() == features[9:].tolist()  # pairs don't cross texts
    assert set(toxicity.text_features(["abcdeX"])[0]) & set(toxicity.text_features(["abcdeY"])[0])


def test_held_out_texts_are_told_apart():
    model = toxicity.learn_weights(*made_up_texts(600, 1))
    texts, labels = made_up_texts(200, 2)
    scores = toxicity.toxic_scores(model, texts)
    assert ((scores >= 0.5) == np.array(labels)).mean() > 0.98
    assert 0 < len(model.features) < 200  # most features weigh nothing
    pieces = [toxicity.toxic_scores(model, [t])[0] for t in texts[:20]]
    assert pieces == pytest.approx(scores[:20].tolist())


def test_a_long_text_is_scored_whole():
    model = toxicity.learn_weights(*made_up_texts(600, 1))
    clean = " ".join(MADE_UP * 15_000)
    low, high = toxicity.toxic_scores(model, [clean, clean + " zorg vrekling zorg vrekling vreklings"])
    assert low < 0.5 < high


def test_documents_with_odd_rows(spark):
    texts, labels = made_up_texts(400, 3)
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, " \n"), (None, texts[0]), (5, texts[5]), (5, texts[6])]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    marks = spark.createDataFrame([*enumerate(labels), (7, None), (3000, 1)], "doc_id long, toxic int")
    learned = toxicity.fit_toxicity_model(docs, marks)
    found = toxicity.score_toxicity(docs, learned).collect()
    assert len(found) == len(rows)
    by_id = {}
    for r in found:
        by_id.setdefault(r.doc_id, []).append(r)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    assert len({by_id[i][0].score for i in (1000, 1001, 1002)}) == 1
    assert by_id[None][0].score == by_id[0][0].score and len(by_id[5]) == 3 and by_id[None][0].held_out is False
    held_out = [r for i in range(400) if i != 5 for r in by_id[i] if r.held_out]
    assert len(held_out) > 50 and sum(r.predicted == labels[r.doc_id] for r in held_out) > 0.97 * len(held_out)
    # What held-out rows are labelled changes nothing.
    other = marks.withColumn("toxic", (1 - marks.toxic).cast("int")).where(id_fold("doc_id", 5) == 0).union(marks.where(id_fold("doc_id", 5) != 0))
    again = toxicity.fit_toxicity_model(docs, other)
    assert again.features.tolist() == learned.features.tolist() and again.weights.tolist() == learned.weights.tolist()


def test_without_labels_all_texts_get_one_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, marks)).collect()
    assert [r.score for r in found] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.where("doc_id > 5"), toxicity.fit_toxicity_model(docs, marks)).count() == 0


def test_punctuation_list():
    assert re.sub(r"[a-zA-Z0-9\s]", "", bytes(range(128)).translate(toxicity._TO_BLANK)[33:].decode()) == ""
