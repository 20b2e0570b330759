"""Working on many texts takes little memory beyond the texts themselves."""

import tracemalloc

import numpy as np

from campflow.llm import language_model, words
from campflow.llm.shared import map_batches


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_a_few_times_the_text():
    texts = ["some words of a text " * 50] * 4000
    assert _peak(lambda: words.word_hashes(texts)) < 10 * sum(map(len, texts))


def test_hashes_are_the_same_for_any_run_of_texts(monkeypatch):
    texts = ["One two", None, "", "three " * 300, " é\tfour"] * 5
    whole = words.word_hashes(texts)
    monkeypatch.setattr(words, "TEXTS", 2)
    monkeypatch.setattr(words, "CHUNK", 64)
    for one, other in zip(whole, words.word_hashes(texts), strict=True):
        assert (one == other).all()


def test_numbering_keys_takes_less_than_sorting_with_places():
    keys = np.random.default_rng(1).integers(0, 300_000, 1_000_000).astype(np.uint64)
    for one, other in zip(language_model._places(keys), np.unique(keys, return_inverse=True), strict=True):
        assert (one == other).all()
    assert _peak(lambda: language_model._places(keys)) < 0.8 * _peak(lambda: np.unique(keys, return_inverse=True))
    assert [len(x) for x in language_model._places(keys[:0])] == [0, 0]


def test_a_function_gets_a_few_hundred_rows_at_once(spark):
    sizes = map_batches(spark.range(3000).coalesce(1), lambda b: {"n": [len(b["id"])] * len(b["id"])}, "n long").collect()
    assert len(sizes) == 3000 and max(r.n for r in sizes) <= 500
