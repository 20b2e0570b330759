"""Score texts with an interpolated bigram model learned from the corpus.

A word's probability mixes its share after the word before it, its share of all
words, and an equal share for every word.  The weights depend on how often the word
before was seen, and expectation-maximisation learns them from held-out counts: a
document's own words are taken out of the counts before its words are predicted.

Documents are handled in blocks.  A block sends each of its distinct words and word
pairs once, with its own counts, and gets back only the totals that other blocks
change, each named by its place among the block's own words or pairs.  A frequent word thus costs one entry per block, and no task holds the
whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm.shared import id_fold, map_batches, read_table, stage, with_range
from campflow.llm.words import mix, word_hashes

FOLDS = 7
HELD_OUT_FOLD = 2
BUCKETS = 16
BLOCK_CHARS = 1 << 23
PART_TOKENS = 1 << 18
END = np.uint64(0x2545F4914F6CDD1D)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and one end for each text, the token before each (an end at the start), and texts' sizes."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END) if len(texts) else words
    return tokens, np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens, counts + 1


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of word pairs; 48 bits of them tell pairs apart well enough and make smaller messages."""
    return mix(before * np.uint64(3) + word) & ~np.uint64(0xFFFF)


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and each key's place among them.

    Like ``np.unique``, in half the memory: a task has fewer than 2**31 keys.
    """
    order = np.argsort(keys).astype(np.int32)
    ordered = keys[order]
    is_new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    distinct = ordered[is_new]
    del ordered
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return distinct, place


def _count(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs among the learned ones."""
    distinct, place = _places(keys)
    return distinct, np.bincount(place[learned], minlength=len(distinct))


def _block_counts(texts: list[str | None], learn: list[bool]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of single words, then of word pairs."""
    tokens, before, sizes = _tokens(texts)
    learned = np.repeat(np.asarray(learn, bool), sizes)
    yield _count(tokens, learned)
    yield _count(_pair(before, tokens), learned)


def _in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deal documents into blocks of neighbouring ids with about ``BLOCK_CHARS`` of text each.

    The text alone sets the number of blocks, so messages don't multiply on clusters with more partitions.
    """
    chars = F.coalesce(F.length("text"), F.lit(0))
    blocks = 1 + (docs.agg(F.sum(chars)).first()[0] or 0) // BLOCK_CHARS
    return with_range(docs, "doc_id", blocks, weight=chars / 4096)[0].withColumnRenamed("_range", "block"), blocks


def _gather_counts(docs: DataFrame, shards: int) -> DataFrame:
    """Totals that blocks don't know by themselves: ``order, block, keys, totals``, and sums per shard."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}
        size = 0
        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            for block, text, learn in zip(*(part[c].to_pylist() for c in ("block", "text", "learn")), strict=True):
                texts, learns = waiting.setdefault(block, ([], []))
                texts.append(text)
                learns.append(learn)
                size += len(text or "")
                if size > BLOCK_CHARS:
                    yield from flush(waiting)
                    waiting, size = {}, 0
        yield from flush(waiting)

    def flush(waiting: dict[int, tuple[list, list]]) -> Iterator[pa.RecordBatch]:
        for block, (texts, learns) in waiting.items():
            for order, (keys, counts) in enumerate(_block_counts(texts, learns)):
                edges = np.searchsorted(keys, [np.uint64((i << 64) // shards) for i in range(1, shards)])
                parts = [(k, c) for k, c in zip(np.split(keys, edges), np.split(counts, edges), strict=True)]
                # Sorted keys compress well as differences, stored byte plane by byte plane.
                yield pa.RecordBatch.from_arrays([
                    pa.array([order] * shards, pa.int32()), pa.array(range(shards), pa.int32()), pa.array([block] * shards, pa.int32()),
                    pa.array([_pack(k) for k, _ in parts], pa.binary()),
                    pa.array([_pack(c.astype(np.uint64), False) for _, c in parts], pa.binary())], ["order", "shard", "block", "keys", "counts"])

    def total(table: pa.Table) -> pa.Table:
        keys = [_unpack(k.as_py()) for k in table["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        distinct, place = _places(keys)
        del keys
        totals = np.zeros(len(distinct), np.int64)
        messages: dict[int, list[int]] = {}
        for i, (block, counts, end) in enumerate(zip(table["block"].to_pylist(), table["counts"], ends, strict=True)):
            known = _unpack(counts.as_py(), False).view(np.int64)
            totals[place[end - len(known):end]] += known  # a message names each key once
            messages.setdefault(block, []).append(i)
        rows = []
        for block, sent in messages.items():
            at, own = _places(np.concatenate([place[ends[i - 1] if i else 0:ends[i]] for i in sent]))
            known = np.bincount(own, np.concatenate([_unpack(table["counts"][i].as_py(), False) for i in sent]), len(at))
            news = totals[at] != known
            if news.any():
                rows.append((block, _pack_places(distinct[at[0]], news), _pack_counts(totals[at[news]]), 0, 0))
        rows.append((-1, b"", b"", int((totals > 0).sum()), int(totals.sum())))
        order = table["order"][0].as_py()
        return pa.table([pa.array([order] * len(rows), pa.int32()), *map(pa.array, zip(*rows, strict=True))],
                        names=["order", "block", "keys", "totals", "n_distinct", "n_counted"]).cast(pa.schema([
                            ("order", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("totals", pa.binary()),
                            ("n_distinct", pa.int64()), ("n_counted", pa.int64())]))

    sent = docs.select("block", "text", "learn").mapInArrow(send, "order int, shard int, block int, keys binary, counts binary")
    return sent.groupBy("order", "shard").applyInArrow(
        total, "order int, block int, keys binary, totals binary, n_distinct long, n_counted long")


def _pack(numbers: np.ndarray, ascending: bool = True) -> bytes:
    """Bytes of 64-bit numbers, plane by plane; of ascending ones, their differences."""
    if ascending and len(numbers):
        numbers = np.diff(numbers, prepend=np.uint64(0))
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes, ascending: bool = True) -> np.ndarray:
    numbers = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(numbers, dtype=np.uint64) if ascending else numbers


def _pack_places(first: np.uint64, marked: np.ndarray) -> bytes:
    """A run of a block's ascending keys: the first one, then a bit for each that tells whether it is marked."""
    return first.tobytes() + np.packbits(marked).tobytes()


def _unpack_places(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Places of the marked ones among all of the block's keys."""
    return np.searchsorted(keys, np.frombuffer(data, np.uint64, 1)[0]) + np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=8)))


def _pack_counts(counts: np.ndarray) -> bytes:
    """Bytes of a text's counts, plane by plane, without the upper planes that are zero."""
    width = max(1, -(-int(counts.max()).bit_length() // 8))
    return counts.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack_counts(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, size)
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, :len(planes)] = planes.T
    return numbers.view(np.int64).ravel()


def _before(counts: np.ndarray) -> np.ndarray:
    """Counts of the token before each token of whole texts: a text's first token follows an end, and the last token is one."""
    return np.roll(counts, 1)


class BlockCounts:
    """Counts over all learned texts of what a block's texts hold."""

    def __init__(self, docs: pa.Table, totals: pa.Table):
        learn = docs["learn"].to_numpy()
        self.tokens, before, self.sizes = _tokens(docs["text"].to_pylist())
        self.learned = np.repeat(learn, self.sizes)
        self.pairs = _pair(before, self.tokens)
        del before
        self.of_word = self._known(0, self.tokens, totals)
        self.of_pair = self._known(1, self.pairs, totals)

    def _known(self, order: int, keys: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Each key's count in the block, corrected by the totals it got."""
        distinct, place = _places(keys)
        counts = np.bincount(place[self.learned], minlength=len(distinct))
        for of, told, total in zip(*(totals[c] for c in ("order", "keys", "totals")), strict=True):
            if of.as_py() == order:
                places = _unpack_places(told.as_py(), distinct)
                counts[places] = _unpack_counts(total.as_py(), len(places))
        return counts[place]

    def parts(self) -> Iterator[tuple[slice, np.ndarray]]:
        """The block's tokens in runs of whole texts with about ``PART_TOKENS`` each, and those texts' sizes."""
        ends = np.cumsum(self.sizes)
        firsts = np.flatnonzero(np.diff(ends // PART_TOKENS, prepend=-1))
        for first, last in zip(firsts, [*firsts[1:], len(ends)], strict=True):
            yield slice(ends[first] - self.sizes[first], ends[last - 1]), self.sizes[first:last]


def _own(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in its own text."""
    text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    _, place, times = np.unique(mix(keys + text), return_inverse=True, return_counts=True)
    return times[place]


def _shares(of_word, of_before, of_pair, n_counted: int, n_distinct: int) -> np.ndarray:
    """Each token's probability by pair, by word and by equal share."""
    pair = np.divide(of_pair, of_before, out=np.zeros(len(of_pair)), where=of_before > 0)
    return np.stack([pair, of_word / max(n_counted, 1), np.full(len(of_pair), 1 / (n_distinct + 1))], 1)


def _bucket(of_before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(of_before, 0) + 1).astype(int), BUCKETS - 1)


def learn_weights(cells: list[tuple[int, int, int, float]], n_distinct: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation over counted cells of (bucket, shares); a row of weights per bucket.

    A bucket without counts weighs words by their share, and a little equally.
    """
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    if not cells:
        return weights
    bucket, pair, word, n = (np.array(c) for c in zip(*cells, strict=True))
    shares = np.stack([np.where(pair > -96, 10.0 ** (pair / 8), 0), np.where(word > -96, 10.0 ** (word / 8), 0),
                       np.full(len(n), 1 / (n_distinct + 1))], 1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[bucket] * shares
        part *= (n / part.sum(1))[:, None]
        sums = np.zeros((BUCKETS, 3))
        np.add.at(sums, bucket, part)
        sums += 0.01 * np.array([0.0, 0.9, 0.1])
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Log probabilities of every whole text under the model and under add-one word counts.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Texts of fold ``HELD_OUT_FOLD`` are scored but not learned from.  Null and empty
    texts consist of their end only; rows that repeat an id count and score each.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", (id_fold("doc_id", FOLDS) != HELD_OUT_FOLD).alias("learn"))
    docs, blocks = _in_blocks(docs)
    totals = stage(_gather_counts(docs, -(-blocks // 3)), "counts")
    n_distinct, n_counted = totals.where("order = 0").agg(F.sum("n_distinct"), F.sum("n_counted")).first()
    n_distinct, n_counted = n_distinct or 0, n_counted or 0
    totals = totals.where("block >= 0").select("block", "order", "keys", "totals")

    counted = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("of_word", pa.binary()), ("of_pair", pa.binary()),
                         ("bucket", pa.int64()), ("pair", pa.int64()), ("word", pa.int64()), ("n", pa.int64())])

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        """A row of counts for each text, then the block's held-out cells."""
        if not left.num_rows:
            return counted.empty_table()
        c = BlockCounts(left, right)
        ends = np.cumsum(c.sizes)[:-1]
        texts = pa.table({"doc_id": left["doc_id"], "held_out": np.logical_not(left["learn"].to_numpy()), "n_tokens": c.sizes.astype(np.int64),
                          "of_word": pa.array(map(_pack_counts, np.split(c.of_word, ends)), pa.binary()),
                          "of_pair": pa.array(map(_pack_counts, np.split(c.of_pair, ends)), pa.binary())})
        found = []
        for at, sizes in c.parts():  # the shares of a whole block's tokens would take most of a task's memory
            rows, of_word = c.learned[at], c.of_word[at] - _own(c.tokens[at], sizes)
            of_before = _before(of_word)
            shares = _shares(of_word, of_before, c.of_pair[at] - _own(c.pairs[at], sizes), n_counted, n_distinct)[rows]
            cell = _bucket(of_before[rows])
            for i in range(2):
                cell = cell * 100 + np.rint(-8 * np.log10(np.maximum(shares[:, i], 1e-12))).astype(int)
            found.append(np.unique(cell, return_counts=True))
        cell, place = np.unique(np.concatenate([cells for cells, _ in found]), return_inverse=True)
        n = np.bincount(place, np.concatenate([times for _, times in found]), len(cell)).astype(np.int64)
        cells = pa.table({"bucket": cell // 10_000, "pair": -(cell // 100 % 100), "word": -(cell % 100), "n": n})
        return pa.concat_tables([texts, cells], promote_options="default").select(counted.names).cast(counted)

    # Written once, so that scoring needs neither the texts nor the totals again.
    counts = stage(docs.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        count, "doc_id long, held_out boolean, n_tokens long, of_word binary, of_pair binary, bucket long, pair long, word long, n long"), "text-counts")
    cells = counts.where("bucket is not null").groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights([tuple(c) for c in cells], n_distinct)

    def score(b: dict[str, list]) -> dict[str, object]:
        known, base_score, scores = [], [], []
        for size, words, pairs in zip(b["n_tokens"], b["of_word"], b["of_pair"], strict=True):
            of_word, of_pair = _unpack_counts(words, size), _unpack_counts(pairs, size)
            of_before = _before(of_word)
            mixed = (weights[_bucket(of_before)] * _shares(of_word, of_before, of_pair, n_counted, n_distinct)).sum(1)
            known.append(int((of_word > 0).sum()))
            base_score.append(float(np.log10((of_word + 1) / (n_counted + n_distinct + 1)).sum()))
            scores.append(float(np.log10(mixed).sum()))
        return {"doc_id": b["doc_id"], "held_out": b["held_out"], "n_tokens": b["n_tokens"], "n_known": known,
                "train_tokens": [n_counted] * len(known), "base_score": base_score, "score": scores}

    return map_batches(counts.where("bucket is null").select("doc_id", "held_out", "n_tokens", "of_word", "of_pair"), score,
                       "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(read_table(spark, data_dir, "documents"))
