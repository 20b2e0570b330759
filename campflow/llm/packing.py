"""Pack tokenised documents into sequences with a grouping genetic algorithm.

The pieces are dealt into shards by hash.  Several islands evolve packings of each
shard; between epochs each island sends its best packing to the next one.  A child
takes over well-filled sequences of one parent whole, drops the other parent's
sequences that hold the same pieces, and puts displaced pieces where they fit best.
"""

from __future__ import annotations

import os
import random
import zlib
from base64 import b64decode
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm.shared import map_batches, read_table, stage

CAPACITY = 2048
PIECES_PER_SHARD = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6

# How the tokenizer cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(folder: str):
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@cache
def _patient_encoder(folder: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_text(text: str, folder: str) -> list[int]:
    """Ids of a text, as ``byte_bpe_50k.json`` gives them; the names of special tokens are ordinary text."""
    try:
        return _encoder(folder)(text)
    except BaseException as error:
        # The faster library gives up on very long runs of blanks with an error of its own kind.
        if type(error).__name__ != "PanicException":
            raise
        return _patient_encoder(folder)(text)


def token_ids(text: str, folder: str) -> np.ndarray:
    """``encode_text`` as an array."""
    return np.array(encode_text(text, folder), np.uint32)


def cut_pieces(documents: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut those longer than ``capacity``.

    Pieces are full but for a document's first.  Null and empty texts give one piece
    of length 1.  Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    def cut(b: dict[str, list]) -> dict[str, object]:
        rows: list[tuple] = []
        for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
            ids = np.append(token_ids(text or "", folder), np.uint32(0)).astype("<u4")
            end = len(ids) % capacity or min(len(ids), capacity)
            start = piece = 0
            while start < len(ids):
                rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                start, end, piece = end, end + capacity, piece + 1
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows, strict=True), strict=True))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), cut,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Sequences of pieces, by best fit: a piece goes where it leaves the least room."""

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]] = ()):
        self.sizes, self.capacity = sizes, capacity
        self.bins = [list(b) for b in bins]
        self.room = [capacity - sum(sizes[i] for i in b) for b in self.bins]

    def add(self, pieces: list[int]) -> None:
        by_room: dict[int, list[int]] = {}
        rooms = 0
        for b, room in enumerate(self.room):
            by_room.setdefault(room, []).append(b)
            rooms |= 1 << room
        for i in pieces:
            size = self.sizes[i]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.bins[b].append(i)
            else:
                room, b = self.capacity, len(self.bins)
                self.bins.append([i])
                self.room.append(room)
            self.room[b] = left = room - size
            by_room.setdefault(left, []).append(b)
            rooms |= 1 << left

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones."""
        return -len(self.bins), sum((self.capacity - r) ** 2 for r in self.room)


def crossover(a: Packing, b: Packing, chance: random.Random) -> Packing:
    """Put some of ``b``'s best-filled sequences into ``a``."""
    full = sorted(range(len(b.bins)), key=b.room.__getitem__)[:max(1, len(b.bins) // 2)]
    taken = chance.sample(full, max(1, len(full) // 3))
    inside = {i for t in taken for i in b.bins[t]}
    kept, displaced = [b.bins[t] for t in taken], []
    for own in a.bins:
        if inside.isdisjoint(own):
            kept.append(own)
        else:
            displaced += [i for i in own if i not in inside]
    child = Packing(a.sizes, a.capacity, kept)
    child.add(sorted(displaced, key=a.sizes.__getitem__, reverse=True))
    return child


def evolve(sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int, generations: int = GENERATIONS) -> Packing:
    """The best packing after some generations; it never has more sequences than any elite."""
    chance = random.Random(seed)
    population = [Packing(sizes, capacity, bins) for bins in elites]
    order = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    while len(population) < 4:
        packing = Packing(sizes, capacity)
        packing.add(order)
        population.append(packing)
        order = sorted(order, key=lambda i: sizes[i] * chance.uniform(0.8, 1), reverse=True)
    least = -(-sum(sizes) // capacity)
    for _ in range(generations):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].bins) == least:
            break
        population[-1] = crossover(population[0], chance.choice(population[1:]), chance)
        population[-2] = crossover(population[1], population[0], chance)
    return max(population, key=Packing.fitness)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, per_shard: int = PIECES_PER_SHARD,
                islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    A shard holds about ``per_shard`` pieces at any data size, so one packing always
    fits one task.  Equal pieces are interchangeable.  An empty table gives an empty one.
    """
    shards = max(1, -(-pieces.count() // per_shard))
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    order = [f.name for f in pieces.schema]
    schema = ", ".join([*columns, "shard long", "island int", "slot int", "bin int", "offset long", "bins int"])
    rows = (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
            .withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
            .withColumns({"slot": F.lit(0), "bin": F.lit(-1)}))

    def epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["slot", *order, "bin"], kind="stable")
        items = group[group["slot"] == group["slot"].min()].reset_index(drop=True)
        sizes, elites = items["length"].tolist(), []
        for _, elite in group[group["bin"] >= 0].groupby("slot"):
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(elite["bin"]):
                bins.setdefault(b, []).append(i)
            elites.append(list(bins.values()))
        best = evolve(sizes, capacity, elites, zlib.crc32(repr([int(k) for k in key]).encode()))
        bin_of, offset = np.empty(len(sizes), np.int32), np.empty(len(sizes), np.int64)
        for b, held in enumerate(best.bins):
            at = 0
            for i in held:
                bin_of[i], offset[i] = b, at
                at += sizes[i]
        return items.assign(slot=0, bin=bin_of, offset=offset, bins=len(best.bins))[[*order, "shard", "island", "slot", "bin", "offset", "bins"]]

    for n in range(epochs):
        if n:  # each island keeps its best packing and gets its neighbour's
            rows = rows.drop("offset", "bins").withColumn("slot", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
                "island", F.pmod(F.col("island") + F.col("slot"), F.lit(islands)).cast("int"))
        rows = stage(rows.groupBy("shard", "island").applyInPandas(epoch, schema), "packings")
    best = rows.groupBy("shard").agg(F.min(F.struct("bins", "island")).alias("best"))
    return (rows.join(best, "shard").where(F.col("island") == F.col("best.island"))
            .select(*order, (F.shiftleft("shard", 20) + F.col("bin")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def pack_documents(documents: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack whole documents; see ``cut_pieces`` and ``pack_pieces``."""
    pieces = stage(cut_pieces(documents, folder, capacity), "pieces")
    # In pandas, a null would turn all ids beside it into floats, which don't hold large ids.
    filled = F.coalesce("doc_id", F.lit(0).cast(pieces.schema["doc_id"].dataType))
    packed = pack_pieces(pieces.withColumns({"no_id": F.isnull("doc_id"), "doc_id": filled}), capacity)
    return packed.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id")
