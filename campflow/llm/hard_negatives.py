"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is stored with one-bit codes of its rotated form: the signs of its
components, then those of what the signs leave over, and so on.  Beside each code lies
its alignment, the length of the vector along the code.  Counting common bits with a
query's bit planes estimates an inner product, and the Cauchy-Schwarz inequality bounds
what the codes leave over.  Only rows whose interval can still matter get an exact
integer product.

Anchors are handled in blocks of bounded size.  Each task compares a block with its own
rows and returns only the best few per anchor, so no pair of all rows is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.shared import read_table, stage
from campflow.session import new_run_dir

CODES = 4
PLANES = 7
ANCHORS_PER_BLOCK = 4096
CELLS = 1 << 19  # products estimated at once

VECTOR = "vec_id long, label int, vector array<long>, codes array<binary>, aligned array<double>, rest double"
FOUND = "anchor_id long, positive long, other_id long, score long"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits (row, code, 64-bit word), alignments (row, code) and length left over of each vector."""
    rest = vectors.astype(float) @ rotation(vectors.shape[1]).T
    bits, aligned = [], []
    for _ in range(codes):
        positive = rest >= 0
        size = np.abs(rest).mean(1)
        bits.append(_words(positive))
        aligned.append(size * np.sqrt(rest.shape[1]))
        rest = rest - np.where(positive, size[:, None], -size[:, None])
    return np.stack(bits, 1), np.stack(aligned, 1), np.linalg.norm(rest, axis=1)


def _words(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Queries:
    """Anchors ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray, planes: int = PLANES):
        self.turned = vectors.astype(float) @ rotation(vectors.shape[1]).T
        self.length = np.linalg.norm(self.turned, axis=1)
        self.low = self.turned.min(1)
        self.step = np.maximum((self.turned.max(1) - self.low) / ((1 << planes) - 1), 1e-9)
        levels = np.rint((self.turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [_words((levels >> p) & 1 == 1) for p in range(planes)]
        near = levels * self.step[:, None] + self.low[:, None]
        self.sums = near.sum(1)
        self.off = np.linalg.norm(self.turned - near, axis=1)

    def bounds(self, bits: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each query (row) with each coded vector (column)."""
        root = np.sqrt(self.turned.shape[1])
        estimate = np.zeros((len(self.low), len(bits)))
        for code in range(bits.shape[1]):
            own = bits[:, code]
            common = np.zeros_like(estimate)
            for p, plane in enumerate(self.planes):
                for w in range(own.shape[1]):
                    common += np.bitwise_count(plane[:, w, None] & own[None, :, w]) * float(1 << p)
            ones = np.bitwise_count(own).sum(1, dtype=np.int64)
            inside = common * self.step[:, None] + self.low[:, None] * ones
            estimate += (2 * inside - self.sums[:, None]) * (aligned[:, code] / root)
        # What the codes leave over, and what the query's planes leave over, at most add their lengths' products.
        size = np.sqrt((aligned ** 2).sum(1) + rest ** 2)
        room = self.length[:, None] * rest + self.off[:, None] * (size + rest)
        room += 1e-9 * self.length[:, None] * size + 1e-3
        return estimate - room, estimate + room


def index_vectors(embeddings: DataFrame, relabel: Callable[[F.Column, F.Column], F.Column] | None = None,
                  codes: int = CODES) -> DataFrame:
    """Integer vectors with their codes, written once: ``vec_id, label, vector, codes, aligned, rest``.

    Components become ``floor(256 * x)``.  Rows with a null id or label, a null vector, or a null
    or non-finite component are left out.  Of rows that share an id, the one with the
    lowest label, then vector, stays.  Shorter vectors are filled with zeros.
    ``relabel`` may replace a label, given the id and the label.
    """
    whole = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) "
                   "and abs(x) < cast('Infinity' as double))")
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), ints.alias("vector"))
    if relabel:
        rows = rows.withColumn("label", relabel(F.col("vec_id"), F.col("label")).cast("int"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    arrow = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("vector", pa.list_(pa.int64())),
                       ("codes", pa.list_(pa.binary())), ("aligned", pa.list_(pa.float64())), ("rest", pa.float64())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = np.zeros((batch.num_rows, size), np.int64)
                for i, v in enumerate(batch["vector"].to_pylist()):
                    vectors[i, :len(v)] = v
                bits, aligned, rest = encode(vectors, codes)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"], batch["label"], pa.array(list(vectors), arrow[2].type),
                    pa.array([[c.tobytes() for c in row] for row in bits], arrow[3].type),
                    pa.array(list(aligned), arrow[4].type), pa.array(rest)], schema=arrow)

    return stage(rows.mapInArrow(code, VECTOR), "vectors")


def _unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors, bits, alignments and rests of a batch of indexed rows."""
    n = batch.num_rows
    bits = np.frombuffer(b"".join(batch["codes"].flatten().to_pylist()), np.uint64)
    return (batch["vec_id"].to_numpy(), batch["label"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(n, -1),
            bits.reshape(n, len(batch["codes"][0]), -1), batch["aligned"].flatten().to_numpy().reshape(n, -1), batch["rest"].to_numpy())


def _best(index: DataFrame, wanted: tuple[np.ndarray, ...], same: bool, keep: int, least_pct: int) -> DataFrame:
    """For each wanted row, the best ``keep`` rows of its own label or of other labels.

    ``wanted`` holds ids, labels and vectors of anchors, and for other labels the
    positive's score that bounds the result's score from above, and ``least_pct``
    percent of it from below.  Each task keeps its best rows only.
    """
    ids, labels, vectors, positives = wanted

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2 for _ in ids]  # scores, ids
        queries = Queries(vectors)
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, CELLS // max(1, len(ids)))):
                other, label, own, *codes = _unpack(batch.slice(at, max(1, CELLS // max(1, len(ids)))))
                low, high = queries.bounds(*codes)
                open_ = (label == labels[:, None]) == same
                if same:
                    open_ &= other != ids[:, None]
                else:
                    open_ &= (high >= np.ceil(least_pct * positives / 100)[:, None]) & (low <= positives[:, None])
                # A row that can't reach the worst of the best so far is out.
                worst = np.array([s[-1] if len(s) == keep else np.iinfo(np.int64).min for s, _ in found], float)
                open_ &= high >= worst[:, None]
                for i in np.flatnonzero(open_.any(1)):
                    j = np.flatnonzero(open_[i])
                    scores = own[j] @ vectors[i]
                    if not same:
                        fits = (100 * scores >= least_pct * positives[i]) & (scores <= positives[i])
                        j, scores = j[fits], scores[fits]
                    scores, names = np.append(found[i][0], scores), np.append(found[i][1], other[j])
                    order = np.lexsort((names, -scores))[:keep]
                    found[i] = scores[order], names[order]
        sizes = [len(s) for s, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, sizes)), pa.array(np.repeat(positives, sizes)),
                pa.array(np.concatenate([n for _, n in found])), pa.array(np.concatenate([s for s, _ in found]))],
                names=["anchor_id", "positive", "other_id", "score"])

    ranked = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "other_id")
    return (index.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= keep))


def mine_hard_negatives(index: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 5,
                        least_pct: int = 80, per_block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """Hard negatives of the rows of ``index`` (see ``index_vectors``) that ``anchors`` selects.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    inner product.  For each, the ``negatives`` best rows of other labels follow that score
    no more than the positive and at least ``least_pct`` percent of it.  Ties go to the lower id.
    An anchor without positives, and a positive without such rows, give none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = index.sparkSession
    folder = f"{new_run_dir(spark, 'hard-negatives')}/blocks"
    chosen = index.where(anchors).select("vec_id", "label", "vector")
    after, block = None, 0
    while True:
        # One block of anchors at a time reaches the driver and the tasks.
        rest = chosen if after is None else chosen.where(F.col("vec_id") > after)
        rows = rest.orderBy("vec_id").limit(per_block).collect()
        ids = np.array([r.vec_id for r in rows], np.int64)
        labels = np.array([r.label for r in rows], np.int64)
        vectors = np.array([r.vector for r in rows], np.int64)
        near = _best(index, (ids, labels, vectors, np.zeros(len(ids), np.int64)), True, positives, 0).collect() if rows else []
        place = np.searchsorted(ids, [r.anchor_id for r in near])
        scores = np.array([r.score for r in near], np.int64)
        # Positives with equal scores share their negatives.
        pairs = np.unique(np.stack([place, scores], 1), axis=0) if near else np.empty((0, 2), np.int64)
        links = spark.createDataFrame([(r.anchor_id, r.score, r.other_id) for r in near], "anchor_id long, positive long, positive_id long")
        found = (_best(index, (ids[pairs[:, 0]], labels[pairs[:, 0]], vectors[pairs[:, 0]], pairs[:, 1]), False, negatives, least_pct)
                 if near else spark.createDataFrame([], f"{FOUND}, rank int"))
        found.join(F.broadcast(links), ["anchor_id", "positive"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
            F.col("positive").alias("positive_score"), F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
        if len(rows) < per_block:
            break
        after, block = rows[-1].vec_id, block + 1
    return spark.read.parquet(folder).drop("block")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings.

    Every seventh row takes part under the next label, so that mislabelled rows show up among the negatives.
    """
    index = index_vectors(read_table(spark, data_dir, "embeddings"),
                          lambda vec_id, label: F.when(F.pmod(vec_id, F.lit(7)) == 0, (label + 1) % 10).otherwise(label))
    return mine_hard_negatives(index, F.pmod("vec_id", F.lit(100)) == 0)
