"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash.  A source's documents below a threshold are taken, and
the threshold that fills the source's budget is found from sums per hash bucket: the
bucket in which the budget runs out is split again until it holds a single hash.  No
document is sorted, and each round sums only what the open buckets hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.shared import read_table, stage
from campflow.operators.numbering import number_rows

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, total_share: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = 2) -> DataFrame:
    """Budget per source: ``source, source_size, target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all sizes.  A target stops at ``most_repeats`` times its source's
    size, and the excess goes to the others by weight until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(sources, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stage(sources.select("source", "source_size", weight.alias("weight"),
                                   (F.col("source_size") * most_repeats).alias("most")), "sources")
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, stopped = 0.0, -1
    while True:
        above = F.col("most") < level * F.col("weight")
        free, held, now = sources.agg(F.sum(F.when(~above, F.col("weight"))), F.sum(F.when(above, F.col("most"))),
                                      F.count(F.when(above, 1))).first()
        if now == stopped or not free:
            break
        level, stopped = (budget - (held or 0)) / free, now
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, total_share: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
                most_repeats: int = 2, passes: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for null and empty texts) and ``taken`` the words that the
    mix takes, repeats counted.  Where a target exceeds its source's size, every document is taken once
    or more and the rest chosen by hash.  The document at which a budget runs out stays out; each further
    pass fills what is left with smaller ones.  Rows that share an id are chosen together.
    Reruns take the same documents.
    """
    docs = stage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS).alias("hash")), "sizes")
    targets = source_targets(docs, total_share, weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = stage(targets.select("source", "source_size", "target", whole.alias("whole"),
                                 (F.col("target") - whole * F.col("source_size")).alias("left0")), "targets")
    same = F.expr("d.source <=> p.source")
    chosen = F.lit(False)
    for n in range(passes):
        open_docs = (docs.alias("d").join(plans.alias("p"), same)
                     .where(~chosen & (F.col("size") > 0) & (F.col("size") <= F.col(f"left{n}"))).select("d.*"))
        ends = _thresholds(open_docs, plans.select("source", F.col(f"left{n}").alias("left")))
        plans = stage(plans.alias("d").join(ends.alias("p"), same, "left").select(
            "d.*", F.coalesce("threshold", F.lit(1 << HASH_BITS)).alias(f"below{n}"),
            F.coalesce("left", F.lit(0.0)).alias(f"left{n + 1}")), "targets")
        chosen = chosen | ((F.col("size") <= F.col(f"left{n}")) & (F.col("hash") < F.col(f"below{n}")))
    taken = F.col("size") * (F.col("whole") + chosen.cast("long"))
    return (docs.alias("d").join(plans.alias("p"), same)
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Hash at which each source's budget runs out, and what is left there: ``source, threshold, left``.

    A source whose documents all fit has no row.
    """
    opened = budgets.withColumn("prefix", F.lit(0).cast("long"))
    closed = None
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        within = F.expr("d.source <=> b.source") & (F.shiftright("hash", shift + BUCKET_BITS) == F.col("b.prefix"))
        sums = (docs.alias("d").join(opened.alias("b"), within)
                .groupBy("b.source", "left", F.shiftright("hash", shift).alias("prefix"))
                .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high")))
        so_far = Window.partitionBy("source").orderBy("prefix")
        found = stage(
            sums.withColumn("before", F.sum("size").over(so_far) - F.col("size"))
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("size")))
            .select("source", (F.col("left") - F.col("before")).alias("left"), "prefix", "low", "high"), "buckets")
        single = F.col("low") == F.col("high")
        ends = found.where(single).select("source", F.col("low").alias("threshold"), "left")
        closed = ends if closed is None else closed.unionByName(ends)
        opened = found.where(~single).select("source", "left", "prefix")
        if opened.isEmpty():
            break
    return closed


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, data_dir, "documents"))
