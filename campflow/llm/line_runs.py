"""Delete later copies of line runs that repeat, within and across documents.

Each document is a sequence of line ids.  Prefix doubling names every run of 1, 2, 4,
... lines by its first occurrence: runs have one name exactly if their lines are
equal.  A run of any length is then known by the names at its two ends, and the
suffixes that share such a name are an interval of the suffix array whose common
prefix is at least that long.  The interval's first member stays, the others go.

Maximal repeated runs are the unions of their shortest sufficient pieces, so it is
enough to look at runs that just reach the wanted number of words.  As every line in
a run has a word, the number of doubling rounds depends on that number alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.shared import let, read_table, stage

MIN_WORDS = 50
PLACE = ["doc_id", "text_key", "at"]


def _sequences(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: its id, place, number in the text, and the lengths of the
    shortest runs of ``min_words`` words that start (``ahead``) and end (``back``) there, if any."""
    line = F.col("line")
    lines = (documents.where("text is not null")
             .select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
             .select("doc_id", "text_key", "number", F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"),
                     F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).where("words > 0"))
    text = Window.partitionBy("doc_id", "text_key")
    lines = (lines.repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "number"])
             .withColumn("at", F.row_number().over(text.orderBy("number")) - 1)
             .withColumn("end", F.sum("words").over(text.orderBy("number"))).withColumn("begin", F.col("end") - F.col("words")))
    # Words before a line only grow, so the lines that begin within the next min_words words are the run.
    ahead = text.orderBy("begin").rangeBetween(0, min_words - 1)
    back = text.orderBy("end").rangeBetween(1 - min_words, 0)
    return lines.select(*PLACE, "number", "a", "b", *[
        F.when(F.sum("words").over(run) >= min_words, F.count("*").over(run)).cast("int").alias(name)
        for name, run in (("ahead", ahead), ("back", back))])


def _name(runs: DataFrame, by: list[str]) -> DataFrame:
    """Name each run by the first place of those equal in ``by``; runs without an equal are left out."""
    first = runs.groupBy(*by).agg(F.min(F.struct(*PLACE)).alias("name"), F.count("*").alias("equal")).where("equal > 1").drop("equal")
    return runs.join(first, by)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: ``doc_id, text_key, numbers`` with the numbers of a text's lines, from 0.

    They lie in a run of whole lines with ``min_words`` words or more that occurs
    earlier, by document id and place.  Lines without a word are skipped.
    """
    lines = _sequences(documents, min_words)
    lines = stage(_name(lines, ["a", "b"]).drop("a", "b"), "lines")
    runs = lines.select(*PLACE, F.explode(F.filter(F.array_distinct(F.array(
        F.struct(F.col("at").alias("start"), F.col("ahead").alias("n")),
        F.struct((F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("n")))),
        lambda r: r["n"].isNotNull())).alias("run")).select("doc_id", "text_key", F.col("run.start").alias("at"), "run.n").distinct()
    runs = stage(runs, "runs")
    longest = runs.agg(F.max("n")).first()[0] or 0

    level, size, copies = lines.select(*PLACE, "name"), 1, None
    while size <= longest:
        ends = level.select("doc_id", "text_key", (F.col("at")).alias("tail"), F.col("name").alias("last"))
        here = (runs.where((F.col("n") >= size) & (F.col("n") < 2 * size)).join(level, PLACE)
                .withColumn("tail", F.col("at") + F.col("n") - size).join(ends, ["doc_id", "text_key", "tail"]))
        # The name may also stand for the run's later copies, so the first place itself is not deleted.
        found = (_name(here.withColumnRenamed("name", "head"), ["n", "head", "last"])
                 .where(F.col("name") != F.struct(*PLACE)).select(*PLACE, "n"))
        copies = found if copies is None else copies.unionByName(found)
        if 2 * size <= longest:
            ahead = level.select("doc_id", "text_key", (F.col("at") - size).alias("at"), F.col("name").alias("next"))
            pairs = level.withColumnRenamed("name", "head").join(ahead, PLACE)
            level = stage(_name(pairs, ["head", "next"]).select(*PLACE, "name"), "names")
        size *= 2
    if copies is None:
        copies = runs.limit(0)
    covered = copies.select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    return (covered.join(lines.select(*PLACE, "number"), PLACE)
            .groupBy("doc_id", "text_key").agg(F.collect_list("number").alias("numbers")))


def delete_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with shortened texts, and ``n_deleted``, the number of lines deleted.

    Of equal runs the first by document id stays.  Null texts stay null, a text whose
    lines with words all go becomes empty, and rows that repeat an id and text change alike.
    Other columns stay as they are.
    """
    gone = repeated_lines(documents, min_words).alias("gone")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    rows = rows.join(gone, F.expr("key = gone.text_key and row.doc_id = gone.doc_id"), "left").select("row", "numbers")
    rows = rows.withColumn("kept", F.when(F.col("numbers").isNotNull(), let(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "numbers"), lambda i: F.get(lines, i)), "\n"))))
    kept = F.when(F.col("numbers").isNull(), F.col("row.text")).when(F.col("kept").rlike(r"[^\x20\x09-\x0D]"), F.col("kept")).otherwise("")
    return rows.select(*[kept.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns],
                       F.when(F.col("numbers").isNull(), 0).otherwise(F.size("numbers")).alias("n_deleted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return delete_repeated_lines(read_table(spark, data_dir, "documents"))
