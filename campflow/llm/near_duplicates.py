"""Exact Jaccard similarity join of documents' word shingles by a token-group matrix.

Two sets can only be similar enough if they differ in few shingles.  If each offers one
more than that, in an order that all sets share, two linked sets offer one in common.
Rare shingles come first in that order, and those offered are the tokens here.  A token
counts for a set only if another set that holds it is alike in size and in a short
summary, which never differs by more than the sets do.  Similar documents form groups; the matrix
holds the union of each group's tokens; two groups that share no token cannot hold a
link and stay closed.  Only groups that share one are opened, and the full sets of the members
that hold it compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.shared import map_batches, read_table, stage
from campflow.llm.words import mix, word_hashes
from campflow.operators.topology import connected_components

GROUP_SIZE = 256
MARKS = 8
CLOSE_MARKS = 32
SAMPLE_TEXTS = 20_000
COMMON_SHINGLES = 1 << 18


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle, and one without words has none.
    """
    words, counts = word_hashes(texts)
    shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        shingles = mix(shingles + words[i:len(words) - width + 1 + i])
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(shingles[at:at + n - width + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for word in words[at:at + n]:
                whole = mix(whole + word)
            sets.append(whole)
        at += n
    return sets


def _digest(shingles: np.ndarray) -> bytes | None:
    """The same for equal sets; None for an empty one."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _common_shingles(texts: DataFrame, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of about ``SAMPLE_TEXTS`` texts hold, in ascending order, and how many do.

    They only set the order in which sets offer their shingles as tokens; links are the same under any order.
    """
    def shingles(b: dict[str, list]) -> dict[str, object]:
        return {"shingles": [s.view(np.int64) for s in shingle_sets(b["text"], width)]}

    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_texts // SAMPLE_TEXTS) or 1)) == 0).select("text")
    common = (map_batches(some, shingles, "shingles array<long>").select(F.explode("shingles").alias("shingle"))
              .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 2")
              .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    found = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], common["n"].to_numpy()[order]


def rare_tokens(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The set's rarest shingles, one more than it may lack of those of a set that it links with."""
    n = len(shingles)
    times = np.zeros(n, np.int64)
    if n and len(common[0]):
        place = np.minimum(np.searchsorted(common[0], shingles), len(common[0]) - 1)
        times = np.where(common[0][place] == shingles, common[1][place], 0)
    chosen = np.argsort(times, kind="stable")[:n + 1 + -percent * n // 100 if n else 0]
    # 48 bits travel lighter; tokens that are equal by chance only cost a comparison.
    return (shingles[chosen] >> np.uint64(16)).view(np.int64)


def parity_marks(shingles: np.ndarray, numbers: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each of 64 places a number, as 64-bit ``numbers``.

    Two sets' marks differ in no more places than the sets differ in shingles.
    """
    places = (mix(shingles) % np.uint64(64 * numbers)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * numbers) & 1).astype(bool)).view(np.int64)


def _with_partner(held: DataFrame, sets: DataFrame, percent: int, numbers: int, label: str = "set") -> DataFrame:
    """Rows whose token is held by a set of another ``label`` that may link with this one, by sizes and marks."""
    marked = held.join(sets.select("set", "size", "marks"), "set")
    differ = " + ".join(f"bit_count(a.marks[{i}] ^ b.marks[{i}])" for i in range(numbers))
    may_link = F.expr(f"a.token = b.token and a.{label} <> b.{label} and 100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size) "
                      f"and {100 + percent} * ({differ}) <= {100 - percent} * (a.size + b.size)")
    return marked.alias("a").join(marked.alias("b"), may_link, "left_semi").select(*held.columns)


def linked_forest(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between two lists of sets, or within one; only as many as connect what is linked.

    Places in ``right`` count on from those in ``left``.
    """
    sets = left + (right or [])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], place[shared]
    _, place = np.unique(place, return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(left), len(right) if right else len(left)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        common += held[:len(left)] @ (held[len(left):] if right else held).T
    size = np.array([len(s) for s in sets])
    union = size[:len(left), None] + (size[len(left):] if right else size) - common
    linked = np.argwhere((100 * common >= percent * union) & (common > 0))
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    forest = []
    for a, b in linked.tolist():
        b += len(left) if right else 0
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            forest.append((a, b))
    return forest


def _deal(members: DataFrame, member: str) -> DataFrame:
    """Groups of about ``GROUP_SIZE`` members that share a ``lead``: ``member, group``."""
    sizes = members.groupBy("lead").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("groups"))
    cut = F.pmod(F.xxhash64(member, F.lit(1)), F.col("groups"))
    return members.join(sizes, "lead").select(member, F.xxhash64("lead", cut).alias("group"))


def _link_within_groups(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Link documents (``first``) that share a ``token`` within groups of them.

    Returns ``first, root`` for those linked to a smaller id: the smallest that links in the group reach.
    """
    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        root = {int(i): int(i) for i in ids}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        texts = table["text"].take(pa.array(order)).to_pylist()
        for a, b in linked_forest(shingle_sets(texts, width), None, percent):
            x, y = sorted((find(int(ids[order[a]])), find(int(ids[order[b]]))))
            root[y] = x
        moved = [(i, find(i)) for i in root if find(i) != i]
        return pa.table({"first": pa.array([i for i, _ in moved], pa.int64()), "root": pa.array([r for _, r in moved], pa.int64())})

    groups = _deal(members.withColumnRenamed("token", "lead"), "first").withColumnRenamed("first", "doc_id")
    return groups.join(texts, "doc_id").groupBy("group").applyInArrow(link, "first long, root long")


def similar_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``: the size of a document's set, and the
    smallest id that links reach, its own included.  Texts with equal sets are joined
    first and compared once.  Null and empty texts have empty sets and link with nothing; rows
    that repeat an id belong to one component.
    """
    def describe(b: dict[str, list]) -> dict[str, object]:
        sets = shingle_sets(b["text"], width)
        return {"doc_id": b["doc_id"], "n_shingles": list(map(len, sets)), "same": list(map(_digest, sets)), "marks": [parity_marks(s, MARKS) for s in sets]}

    def describe_closely(b: dict[str, list]) -> dict[str, object]:
        sets = shingle_sets(b["text"], width)
        return {"same": list(map(_digest, sets)), "size": list(map(len, sets)), "marks": [parity_marks(s, CLOSE_MARKS) for s in sets]}

    def tokens(b: dict[str, list]) -> dict[str, object]:
        sets = shingle_sets(b["text"], width)
        return {"same": list(map(_digest, sets)), "tokens": [rare_tokens(s, common.value, percent) for s in sets]}

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    docs = stage(map_batches(texts, describe, "doc_id long, n_shingles long, same binary, marks array<long>"), "sets")
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(texts, docs.count(), width))
    first = docs.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    sets = stage(docs.where("same is not null").select(F.xxhash64("same").alias("set"), F.col("n_shingles").alias("size"), "marks")
                 .dropDuplicates(["set"]), "distinct-sets")

    # Documents by the tokens that several of them hold; the hash stands for a set.
    of_token = Window.partitionBy("token")
    held = (map_batches(texts, tokens, "same binary, tokens array<long>").select(F.xxhash64("same").alias("set"), F.explode("tokens").alias("token"))
            .select("*", F.min("set").over(of_token).alias("low"), F.max("set").over(of_token).alias("high"))
            .where("low < high").select("set", "token").distinct())
    held = stage(_with_partner(stage(held, "tokens"), sets, percent, MARKS), "tokens")
    # Tokens held by the very same sets say the same.
    holders = held.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set") % (1 << 40)).alias("who"))
    held = held.join(holders, "token").select("set", "n", F.xxhash64("n", "who").alias("token")).distinct()
    held = stage(held, "tokens")

    # A set's home is its commonest token.  Sets of one home move together to the largest home
    # found among those that hold that token, so that a family of near copies shares a few groups.
    home = stage(held.groupBy("set").agg(F.max(F.struct("n", "token")).alias("home")), "homes")
    lead = held.join(home, "set").groupBy("token").agg(F.max("home").alias("lead"))
    home = (home.join(lead, F.col("home.token") == F.col("token"))
            .join(first.select("first", F.xxhash64("same").alias("set")), "set").select("set", "first", "lead.token"))
    home = stage(home, "leads")
    # Only these texts can link with others that aren't equal.
    texts = stage(texts.join(home.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "texts")

    # Members of a home are linked within groups, then the groups' results among themselves.
    # What is known to be linked needs no further comparison, however many copies there are.
    near = stage(_link_within_groups(home.select("first", "token"), texts, width, percent), "near")
    roots = home.join(near, "first", "left").select("token", F.coalesce("root", "first").alias("first")).distinct()
    over = stage(_link_within_groups(roots, texts, width, percent).select(F.col("first").alias("root"), F.col("root").alias("top")), "near")
    home = (home.join(near, "first", "left").withColumn("root", F.coalesce("root", "first")).join(over, "root", "left")
            .select("set", "first", F.col("token").alias("lead"), F.coalesce("top", "root").alias("label")))
    home = stage(home, "labels")

    # Tokens whose holders are all linked already have nothing left to show.
    held = held.select("set", "token").join(home, "set")
    unlinked = held.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    sets = (map_batches(texts, describe_closely, "same binary, size long, marks array<long>")
            .select(F.xxhash64("same").alias("set"), "size", "marks").dropDuplicates(["set"]))
    held = stage(_with_partner(held.join(unlinked, "token"), stage(sets, "distinct-sets"), percent, CLOSE_MARKS, "label"), "tokens")
    # Large linked families have groups of their own; the rest is grouped by home.
    rest = held.select("set", "lead", "label").distinct()
    large = rest.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= GROUP_SIZE).select("label", F.lit(True).alias("large"))
    rest = rest.join(large, "label", "left").select("set", F.when(F.col("large"), F.xxhash64("label")).otherwise(F.col("lead")).alias("lead"))
    rest = _deal(rest, "set")
    rest = stage(rest.join(home.select("set", "first"), "set"), "groups")
    # The matrix holds each group's tokens.  Two groups open if they share one whose holders aren't
    # all linked yet, and only for the members that hold it: documents that link share a token.
    holders = stage(held.select("set", "token", "label").join(rest.select("set", "first", "group"), "set")
                    .select("token", "group", "first", "label").distinct(), "holders")
    matrix = stage(holders.groupBy("token", "group").agg(F.min("label").alias("low"), F.max("label").alias("high")), "matrix")
    other = matrix.select("token", *[F.col(c).alias(f"other_{c}") for c in ("group", "low", "high")])
    pairs = (matrix.join(other, "token").where("group <= other_group and least(low, other_low) < greatest(high, other_high)")
             .select("token", F.col("group").alias("left"), F.col("other_group").alias("right")))
    opened = (pairs.withColumn("group", F.explode(F.array_distinct(F.array("left", "right"))))
              .join(holders.select("token", "group", F.col("first").alias("doc_id")), ["token", "group"])
              .select("left", "right", "group", "doc_id").distinct().join(texts, "doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = shingle_sets(table["text"].to_pylist(), width)
        left = table["group"].to_numpy() == table["left"].to_numpy()
        order = np.concatenate([np.flatnonzero(left), np.flatnonzero(~left)])
        sets, n = [sets[i] for i in order], int(left.sum())
        links = linked_forest(sets[:n], sets[n:] or None, percent) if n else []
        ends = ids[order][np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"src": pa.array(ends[:, 0], pa.int64()), "dst": pa.array(ends[:, 1], pa.int64())})

    links = opened.groupBy("left", "right").applyInArrow(compare, "src long, dst long")
    known = home.where("first <> label").select(F.col("first").alias("src"), F.col("label").alias("dst"))
    links = stage(links.unionByName(known), "links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("first")).distinct()
    components = connected_components(linked, links, "first")
    of_set = first.join(components, "first", "left").select("same", F.coalesce("component", "first").alias("component_id"))
    return docs.join(of_set, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share at least 90 percent of their three-word shingles."""
    return similar_components(read_table(spark, data_dir, "documents"), 3, 90)
