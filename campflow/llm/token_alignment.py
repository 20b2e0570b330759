"""Align the tokens that two tokenizers cut from the same text.

Both token sequences cover the text's bytes.  For each token start, an as-of merge
finds the other side's token that covers it; the union of both directions is every
overlapping pair of tokens.  Where tokens of both sides end together, a group ends.

Pair counts over the whole corpus go back to the documents in blocks: a block sends each
pair of token ids that it holds once, with its own count, and gets the totals back.  A
frequent pair thus costs one row per block, and no task holds all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.packing import encode_text
from campflow.llm.shared import read_table, stage

SLICE = 1 << 21  # characters of text aligned at once
BLOCK = 1 << 24  # characters of text whose pairs are sent together
SECOND = 15  # bits of a pair's key that hold the second id
KNOWN_CHARS = 1 << 23  # characters of words whose ids are kept

# A word takes the white space before it, and the next word too if what parts them doesn't
# start with a blank.  No token of either tokenizer crosses such a border, so that the ids
# of a text are those of its words.
_SPACE = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(rf"[ {_SPACE}]*+[^ {_SPACE}]++(?:[{_SPACE}][ {_SPACE}]*+[^ {_SPACE}]++)*+(?:[{_SPACE}][ {_SPACE}]*+)?|[ {_SPACE}]++")


class Vocabularies:
    """Both tokenizers, with the bytes of each token and the ids of words met before."""

    def __init__(self, folder: str):
        import sentencepiece

        self.folder = folder
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            tokens = json.load(file)["model"]["vocab"]
        # Byte-level tokens write each byte as one character.
        self.first_size = np.zeros(max(tokens.values()) + 1, np.int64)
        self.first_size[list(tokens.values())] = list(map(len, tokens))
        self.second = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.second_size = np.array(list(map(len, self.second)), np.int64)
        numbers = [str(i).encode() for i in range(max(len(self.first_size), len(self.second)))]
        # Numbers with what may follow them: another token of the side, the other side, or the next group.
        self.numbers = [n + end for end in (b",", b"|", b";") for n in numbers]
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_chars = 0
        self.ids = array("i"), array("i")
        self.sizes = array("i"), array("i")
        self.whole = array("b")

    def _learn(self, words: list[str]) -> None:
        blank = self.pieces.piece_to_id("\u2581")
        firsts = [encode_text(w, self.folder) for w in words]
        # The tokenizer puts no blank before nothing.
        seconds = [ids or [blank] for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.known_chars += sum(map(len, words))
        self.whole.extend([b"".join(map(self.second.__getitem__, ids)) == w.encode() for w, ids in zip(words, seconds, strict=True)])
        for side, found in enumerate((firsts, seconds)):
            self.ids[side].extend(chain.from_iterable(found))
            self.sizes[side].extend(map(len, found))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side, the ids of all texts in a row and each text's number of them.

        A text gets a blank in front.  One that the second side changes has no ids.
        """
        if self.known_chars > KNOWN_CHARS:
            self._forget()
        words = [WORD.findall(f" {t}") if t else [] for t in texts]
        every = [w for text in words for w in text]
        self._learn([w for w in dict.fromkeys(every) if w not in self.known])
        word = np.array(list(map(self.known.__getitem__, every)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, words)))
        changed = np.bincount(text, np.array(self.whole)[word] == 0, len(texts)) > 0
        word, text = word[~changed[text]], text[~changed[text]]
        found = []
        for ids, sizes in zip(self.ids, self.sizes, strict=True):
            sizes = np.array(sizes, np.int64)
            start, size = (np.cumsum(sizes) - sizes)[word], sizes[word]
            place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            found.append((np.array(ids, np.int64)[place], np.bincount(text, size, len(texts)).astype(np.int64)))
        return found


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> Vocabularies:
    return Vocabularies(folder)


def align(starts: np.ndarray, other_starts: np.ndarray, doc: np.ndarray, other_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both sides' tokens that share a byte.

    Starts are byte positions over all documents of a batch, one document after the other.
    """
    left = pd.DataFrame({"at": starts, "doc": doc, "row": np.arange(len(starts))})
    right = pd.DataFrame({"at": other_starts, "doc": other_doc, "other": np.arange(len(other_starts))})
    covering = pd.merge_asof(left, right, on="at", by="doc")
    # Tokens that start together are found already.
    inside = right[~np.isin(other_starts, starts, assume_unique=True)]
    back = pd.merge_asof(inside, left, on="at", by="doc")
    return np.concatenate([covering["row"], back["row"]]), np.concatenate([covering["other"], back["other"]])


def _align_texts(vocabularies: Vocabularies, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Figures of each text, then (text, pair) keys and how many links hold them."""
    (first, n_first), (second, n_second) = vocabularies.encode(texts)
    doc, second_doc = np.repeat(np.arange(len(texts)), n_first), np.repeat(np.arange(len(texts)), n_second)
    size, second_size = vocabularies.first_size[first], vocabularies.second_size[second]
    ends, second_ends = np.cumsum(size), np.cumsum(second_size)
    row, other = align(ends - size, second_ends - second_size, doc, second_doc)

    shared = np.intersect1d(ends, second_ends, assume_unique=True)
    last, second_last = np.isin(ends, shared, assume_unique=True), np.isin(second_ends, shared, assume_unique=True)
    group, second_group = np.cumsum(last) - last, np.cumsum(second_last) - second_last
    # In the text of the groups, a group's first side goes before its second side.
    width = len(vocabularies.numbers) // 3
    items = np.empty(len(ends) + len(second_ends), np.int64)
    before = np.concatenate([[0], np.cumsum(np.bincount(second_group, minlength=len(shared)))])
    items[np.arange(len(ends)) + before[group]] = first + width * last
    upto = np.cumsum(np.bincount(group, minlength=len(shared)))
    items[np.arange(len(second_ends)) + upto[second_group]] = second + 2 * width * second_last
    at = np.cumsum(n_first + n_second)
    digests = []
    for start, end in zip(at - n_first - n_second, at, strict=True):
        digests.append(hashlib.sha256(b"".join(map(vocabularies.numbers.__getitem__, items[start:end].tolist()))[:-1]).hexdigest() if end > start else "")

    keys, links = np.unique((doc[row] << 32) | (first[row] << SECOND) | second[other], return_counts=True)
    return ({"n_a": n_first, "n_b": n_second, "n_groups": np.bincount(doc[last], minlength=len(texts)),
             "n_links": np.bincount(doc[row], minlength=len(texts)), "groups_sha256": digests}, keys, links)


def align_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Align both tokenizers' tokens of every whole text, which gets a blank in front.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  A
    link is a pair of overlapping tokens, and a pair of ids counts as often as links hold
    it in all documents.  ``count_sum`` adds the counts of a document's links, and
    ``n_best`` counts those whose first id is the most frequent partner of the second.
    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and an
    empty digest.  Repeated rows count and return each; an empty table gives an empty one.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "links")
    schema = (f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "places binary, links binary, pairs array<long>, times array<long>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(folder)
        block, size, rows, keys, links = TaskContext.get().partitionId() << 32, 0, [], [], []
        for ids, texts in _slices(batches):
            found, key, link = _align_texts(vocabularies, texts)
            rows.append({"doc_id": ids} | found)
            keys.append(key)
            links.append(link.astype(np.uint32))
            size += sum(len(t or "") for t in texts)
            if size >= BLOCK:
                yield from flush(block, rows, keys, links)
                block, size, rows, keys, links = block + 1, 0, [], [], []
        if rows:
            yield from flush(block, rows, keys, links)

    def flush(block: int, rows: list[dict], keys: list[np.ndarray], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs = np.unique(np.concatenate([np.unique(k & 0xFFFFFFFF) for k in keys]))
        times = np.zeros(len(pairs), np.int64)
        for row, key, link in zip(rows, keys, links, strict=True):
            place = np.searchsorted(pairs, key & 0xFFFFFFFF)
            times += np.bincount(place, link, len(pairs)).astype(np.int64)
            edges = np.searchsorted(key >> 32, np.arange(1, len(row["doc_id"])))
            row["places"] = [_pack(np.diff(p, prepend=0)) for p in np.split(place, edges)]
            row["links"] = [_pack(n) for n in np.split(link, edges)]
            yield batch({"block": [block] * len(edges := row["doc_id"]), "pairs": [None] * len(edges), "times": [None] * len(edges)} | row)
        yield batch({f: [None] for f in fields} | {"block": [block], "pairs": [pairs], "times": [times]})

    names = ["block", *fields, "pairs", "times"]
    types = _arrow_types(documents.sparkSession, schema)

    def batch(columns: dict[str, object]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[n], t) for n, t in zip(names, types, strict=True)], names)

    found = stage(documents.select("doc_id", "text").mapInArrow(cut, schema), "aligned")
    sent = stage(found.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "times"))), "pairs")
    # A second id has at most as many partners as the first vocabulary has ids.
    best = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND((1 << SECOND) - 1)))
    counts = sent.groupBy("pairs").agg(F.sum("times").alias("count")).withColumn("is_best", F.col("count") == best)
    told = sent.select("block", "pairs").join(counts, "pairs")

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["pairs"].to_numpy())
        count, is_best = right["count"].to_numpy()[order], right["is_best"].to_numpy()[order]
        sums, bests = [], []
        for places, links in zip(left["places"].to_pylist(), left["links"].to_pylist(), strict=True):
            place, times = np.cumsum(_unpack(places)), _unpack(links)
            sums.append(int(count[place] @ times))
            bests.append(int(times[is_best[place]].sum()))
        return left.drop(["block", "places", "links"]).append_column("n_best", pa.array(bests, pa.int64())).append_column(
            "count_sum", pa.array(sums, pa.int64()))

    texts = found.where("pairs is null").drop("pairs", "times")
    none = texts.where("n_links = 0").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                                             F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    return (texts.where("n_links > 0").groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        look_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
        .unionByName(none).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of about ``SLICE`` characters, at least one text each."""
    ids, texts, size = [], [], 0
    for part in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
        for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
            if size >= SLICE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers under 2 ** 32, with their number in front."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _arrow_types(spark: SparkSession, schema: str) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema)).types


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents; ``TOKENIZER_DIR`` names the vocabularies' folder."""
    return align_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
