"""Two verdicts on a text's quality, both from a line-level conditional random field.

``score_quality`` gives a probability; ``apply_quality_rules`` counts plain rule
figures and decides by the share of content lines.  Both read whole texts in one
pass without a shuffle; only the labelled sample that fits the chain reaches the
driver, and its size is a parameter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm import line_crf
from campflow.llm.shared import id_fold, map_batches, read_table

MAX_TRAINING_TEXTS = 4000
MAX_TRAINING_CHARS = 20_000
HELD_OUT_FOLDS = 5
KEEP_SCORE = 0.3
TEXTS_AT_ONCE = 500

SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW = 8


def fit_line_model(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS,
                   max_chars: int = MAX_TRAINING_CHARS) -> line_crf.LineModel:
    """Learn the line chain from at most ``max_texts`` labelled texts.

    Rows whose id falls in fold 0 of ``HELD_OUT_FOLDS`` are never learned from.  The
    sample is the rows with the smallest id hashes among texts of at most
    ``max_chars`` characters, so reruns learn the same model.  Null labels are skipped.
    """
    usable = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (id_fold("doc_id", HELD_OUT_FOLDS) != 0))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    texts = documents.select("doc_id", "text").where(F.length(F.coalesce("text", F.lit(""))) <= max_chars)
    rows = (texts.join(F.broadcast(usable), "doc_id").select("doc_id", "text", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_texts).collect())
    return line_crf.fit([r.text for r in rows], [r.label for r in rows])


def score_quality(documents: DataFrame, model: line_crf.LineModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    The score is the length-weighted mean of the lines' forward-backward marginals,
    0 to 1.  Null and empty texts count as one empty line and get its score; equal
    texts get equal scores; repeated rows are scored each; an empty table gives none.
    """
    scored = map_batches(
        documents.select("doc_id", "text"),
        lambda b: {"doc_id": b["doc_id"], "score": line_crf.text_scores(model, *line_crf.line_features(b["text"]))},
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", (id_fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= keep_score).cast("int").alias("predicted"))


def keep_good_texts(documents: DataFrame, model: line_crf.LineModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores at least ``keep_score``."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        # The features of a whole batch of long texts would take several times the texts' memory.
        parts = (texts[at:at + TEXTS_AT_ONCE].tolist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pd.Series([x for part in parts for x in line_crf.text_scores(model, *line_crf.line_features(part))], dtype=float)

    return documents.where(score("text") >= keep_score)


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of a text.

    Words are runs without ASCII white space.  A window of eight words that the
    text holds twice or more marks all of its words, the first copy's too.
    """
    text = text or ""
    words = re.split(r"[\x20\x09-\x0D]+", text.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    words = words if words[0] else []
    lines = Counter(line for line in text.split("\n") if line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    marked = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                marked += i + WINDOW - max(i, end)
                end = i + WINDOW
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), lines.total() - len(lines), marked


def apply_quality_rules(documents: DataFrame, model: line_crf.LineModel, min_content: float = 0.5,
                        min_words: int = 20, max_repeated_pct: int = 30) -> DataFrame:
    """Count each whole text's rule figures and decide whether to keep it.

    A text with under ``min_words`` words, or more than ``max_repeated_pct`` percent of
    them in repeated windows, fails the base rules.  Of the others, Viterbi decoding
    marks each line as content or boilerplate, and a text stays if content lines hold
    at least ``min_content`` of its characters.  Null and empty texts have no words and fail.
    """
    def decide(b: dict[str, list]) -> dict[str, object]:
        counts = np.array([rule_counts(t) for t in b["text"]], np.int64)
        x, sizes, starts = line_crf.line_features(b["text"])
        content = line_crf.best_path(model, x, starts) * sizes
        share = np.add.reduceat(content, starts) / np.add.reduceat(sizes, starts)
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counts.T
        failed = (n_words < min_words) | (100 * n_repeat_words > max_repeated_pct * n_words)
        return {"doc_id": b["doc_id"], "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
                "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
                "kept": ~failed & (share >= min_content), "content_share": share}

    return map_batches(
        documents.select("doc_id", "text"), decide,
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, "
        "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_line_model(documents, read_table(spark, data_dir, "labels")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, fit_line_model(documents, read_table(spark, data_dir, "labels")))
