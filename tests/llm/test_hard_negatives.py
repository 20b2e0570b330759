"""Hard negatives against a search over all pairs, on made-up vectors with ties, copies and missing values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from campflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, positives=5, negatives=5, least_pct=80):
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for anchor in filter(is_anchor, rows):
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and least_pct * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] * 0.3 + chance.normal(size=20) * 0.2).astype(np.float32).tolist(), i % 3, "x") for i in range(600)]
    rows += [(600 + i, rows[i][1], (i + 1) % 3, None) for i in range(60)]  # copies under another label
    rows += [(700, None, 1, "x"), (710, rows[0][1], None, "x"), (720, [None, *rows[0][1][1:]], 1, "x"),
             (730, [float("nan"), *rows[0][1][1:]], 1, "x"), (740, [float("inf"), *rows[0][1][1:]], 1, "x"), (750, [0.0] * 20, 2, "x")]
    return rows


@pytest.mark.parametrize("per_block", [7, 4096])
def test_equal_to_all_pairs(spark, rows, per_block):
    index = hard_negatives.index_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = hard_negatives.mine_hard_negatives(index, F.col("vec_id") % 10 == 0, per_block=per_block)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_bounds_hold_every_product_and_rule_rows_out():
    chance = np.random.default_rng(1)
    vectors = np.floor(256 * chance.normal(size=(500, 48)) * 0.2).astype(np.int64)
    vectors[3] = 0
    low, high = hard_negatives.Queries(vectors[:20]).bounds(*hard_negatives.encode(vectors))
    exact = vectors[:20] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high < 0.5 * np.diag(exact)[:20, None]).mean() > 0.5


def test_repeated_ids_few_rows_and_empty_tables(spark):
    made_up = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0], 1, ""), (2, [0.9, 0.1], 2, ""), (2, [0.9, 0.1], 3, "")]
    index = hard_negatives.index_vectors(spark.createDataFrame(made_up, SCHEMA))
    assert index.count() == 3
    found = hard_negatives.mine_hard_negatives(index, F.col("vec_id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 65536, 230 * 256)]
    for none in (index.where("vec_id > 9"), hard_negatives.index_vectors(spark.createDataFrame([], SCHEMA))):
        assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
