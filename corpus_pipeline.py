"""Prepare training sequences from raw documents: filter, de-duplicate, mix and pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents that its
predecessor kept and the folder of input tables; all but the last return documents
with the columns they got.  A document without an id is treated like any other and stays without one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm import line_runs, mixing, near_duplicates, packing, quality
from campflow.llm.shared import read_table, stage


def _fill_ids(docs: DataFrame) -> DataFrame:
    """Give documents without an id a large number of their own, marked by ``_filled``."""
    number = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 2))
    filled = stage(docs.where("doc_id is null").withColumns({"doc_id": number, "_filled": F.lit(True)}), "filled-ids")
    return docs.where("doc_id is not null").withColumn("_filled", F.lit(False)).unionByName(filled)


def _given_ids(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Take filled ids away again."""
    return docs.withColumn("doc_id", F.when(~F.col("_filled"), F.col("doc_id"))).select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good_texts(docs, quality.fit_line_model(docs, read_table(spark, sf_dir, "labels")))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; documents that lose all of their lines go."""
    shorter = line_runs.delete_repeated_lines(_fill_ids(docs)).where("n_deleted = 0 or text <> ''")
    return _given_ids(shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near-equal texts, keep the one with the smallest id."""
    filled = _fill_ids(docs)
    found = near_duplicates.similar_components(filled)
    return _given_ids(filled.join(found.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source mix does; repeats are repeated rows."""
    filled = _fill_ids(docs)
    taken = mixing.mix_sources(filled).where("taken > 0").select(
        "doc_id", (F.col("taken") / F.col("size")).cast("int").alias("times")).dropDuplicates(["doc_id"])
    return _given_ids(filled.join(taken, "doc_id").withColumn("times", F.explode(F.sequence(F.lit(1), "times"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
