"""Language-model scores don't depend on how texts are dealt into blocks, nor blocks on the cluster."""

import random

import numpy as np
import pyarrow as pa
import pytest

from campflow.llm import language_model


@pytest.fixture()
def docs(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["a", "bee", "sea", "Dee", "é"], [9, 5, 3, 2, 1], k=draw.randrange(80))) for _ in range(120)]
    texts[7:10] = [None, "", "one long text " * 2000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).cache()


def test_blocks_follow_the_text_not_the_partitions(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 5000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("3", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            dealt, blocks = language_model._in_blocks(docs.selectExpr("*", "true as learn"))
            assert dealt.count() == docs.count()
            found.append((blocks, language_model._gather_counts(dealt.coalesce(1), 4).count()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and found[0][0] > 3


def test_scores_are_the_same_for_any_block_size(docs, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, pytest.approx(r.base_score), pytest.approx(r.score, rel=1e-3))
                for r in language_model.score_texts(docs).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 3000)
    assert scores() == whole and len(whole) == 120


def test_a_block_is_weighed_in_runs_of_whole_texts(docs, monkeypatch):
    rows = docs.selectExpr("*", "doc_id % 3 > 0 as learn").toArrow()
    none = pa.table({"order": [], "keys": [], "totals": []})
    monkeypatch.setattr(language_model, "PART_TOKENS", 500)
    block = language_model.BlockCounts(rows, none)
    parts = list(block.parts())
    assert len(parts) > 3 and sorted(np.concatenate([sizes for _, sizes in parts])) == sorted(block.sizes)
    own = np.concatenate([language_model._own(block.tokens[at], sizes) for at, sizes in parts])
    assert (own == language_model._own(block.tokens, block.sizes)).all()
    assert all(at.stop - at.start == sizes.sum() for at, sizes in parts)


def test_totals_name_their_words_by_a_bit_each(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 20_000)
    texts = docs.sparkSession.range(4000).selectExpr("id as doc_id", "concat('w', id % 2000, ' v', id % 2000) as text", "true as learn")
    dealt, blocks = language_model._in_blocks(texts)
    found = language_model._gather_counts(dealt, 1).where("block >= 0 and order = 0").collect()
    # Two blocks hold the same 4000 words and one end each.
    assert blocks == 2 and len(found) == 2 and all(len(r["keys"]) < 600 and len(r["totals"]) >= 3900 for r in found)
