"""Document fingerprints from the terms of a middle frequency band (I-Match).

A lexicon keeps the terms whose share of documents lies in a chosen band.  A text's
distinct lexicon terms are dealt into random sub-lexicons, sorted, and hashed per
sub-lexicon.  An edit changes only the hashes of the sub-lexicons it touches, so the
share of equal hashes tells how alike two texts are.

Everything runs as DataFrame functions.  The lexicon travels as a bit array of fixed
size: a band that starts at a share ``s`` of the documents holds at most (mean
distinct terms of a document) / ``s`` terms, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campflow.llm.shared import let, read_table, with_range

LEXICON_BITS = 21
SUBLEXICONS = 32
FEW_TERMS = 12
# What hashing an empty sub-lexicon gives: the seed of the hash function.
NO_TERM = "002A"


def _terms(text: Column) -> Column:
    """Distinct 64-bit hashes of a text's lower-case words."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def build_lexicon(documents: DataFrame, least: float = 0.0005, most: float = 0.1) -> Column:
    """A bit array, as a constant array of longs, that marks the terms found in that share of the documents.

    Terms of a single document never count.  An empty table marks nothing.
    """
    frequency = (documents.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term"))
                 .groupBy("term").agg(F.count("*").alias("n")))
    total = documents.agg(F.count("*").alias("documents")).scalar()
    place = F.col("term").bitwiseAND((1 << LEXICON_BITS) - 1)
    marks = (frequency.where((F.col("n") >= F.greatest(F.lit(2), total * least)) & (F.col("n") <= F.greatest(F.lit(2), total * most)))
             .select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(term & 63 as int))").alias("bits")))
    bits = dict(marks.groupBy("at").agg(F.bit_or("bits")).collect())
    words = ",".join(str(bits.get(at, 0)) for at in range(1 << (LEXICON_BITS - 6)))
    return F.split(F.lit(words), ",").cast("array<bigint>")


def add_fingerprint(df: DataFrame, text: str, name: str, lexicon: Column) -> DataFrame:
    """Add column ``name``: the level and sub-lexicon hashes of column ``text`` as a string.

    A text with fewer than ``FEW_TERMS`` lexicon terms uses all of its terms.  Longer
    texts use sparser sub-lexicons, so that each holds about one of their terms; two
    neighbouring levels are kept, so that texts of slightly different length compare.
    Null counts as empty; a text without any term has blank hashes.
    """
    known = F.filter(F.col("_all"), lambda h: F.getbit(
        F.get(lexicon, F.shiftright(h.bitwiseAND((1 << LEXICON_BITS) - 1), 6).cast("int")), h.bitwiseAND(63).cast("int")) == 1)
    df = df.withColumn("_all", _terms(F.coalesce(F.col(text), F.lit("")))).withColumn("_known", known)
    df = df.withColumn("_terms", F.when(F.size("_known") < FEW_TERMS, F.col("_all")).otherwise(F.col("_known")))
    df = df.withColumn("_level", F.greatest(
        F.lit(0), F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1)) / SUBLEXICONS))).cast("int"))
    hashes = []
    for step in (0, 1):
        sparse = f"_sparse{step}"
        df = df.withColumn(sparse, let(F.struct("_terms", F.expr(f"shiftleft(1L, _level + {step}) - 1").alias("mask")), lambda v: F.sort_array(F.filter(
            v["_terms"], lambda h: F.shiftrightunsigned(h, 32).bitwiseAND(v["mask"]) == 0))))
        hashes += [_subset_hash(sparse, k) for k in range(SUBLEXICONS)]
    return df.withColumn(name, F.concat(F.lpad(F.col("_level").cast("string"), 2, "0"), *hashes)).drop(
        "_all", "_known", "_terms", "_level", "_sparse0", "_sparse1")


def _subset_hash(terms: str, k: int) -> Column:
    held = f"filter({terms}, h -> (shiftrightunsigned(h, 24) & {SUBLEXICONS - 1}) = {k})"
    return F.expr(f"lpad(right(hex(xxhash64({held})), 4), 4, '0')")


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes of two fingerprints among those that either text fills, 0 to 1."""
    width = 4 * SUBLEXICONS
    level_a, level_b = (F.substring(c, 1, 2).cast("int") for c in (a, b))

    def part(column: str, step: int) -> Column:
        return F.substring(column, 3 + step * width, width)

    left = F.when(level_a == level_b, F.substring(a, 3, 2 * width)).when(level_a < level_b, part(a, 1)).otherwise(part(a, 0))
    right = F.when(level_a == level_b, F.substring(b, 3, 2 * width)).when(level_a < level_b, part(b, 0)).otherwise(part(b, 1))
    pairs = F.arrays_zip(_chunks(left).alias("x"), _chunks(right).alias("y"))
    filled = F.size(F.filter(pairs, lambda p: (p["x"] != NO_TERM) | (p["y"] != NO_TERM)))
    equal = F.size(F.filter(pairs, lambda p: (p["x"] != NO_TERM) & (p["x"] == p["y"])))
    return (F.when(F.col(a) == F.col(b), 1.0).when(F.abs(level_a - level_b) > 1, 0.0)
            .when(filled > 0, equal / filled).otherwise(0.0))


def _chunks(hashes: Column) -> Column:
    return F.regexp_extract_all(hashes, F.lit("(.{4})"), F.lit(1))


def with_next_row(df: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Add ``next``: the ``carried`` columns of the row with the next lower ``order``; after the last, the first.

    Rows are dealt into ranges of ``order``.  A range ends at the value of an existing
    row, so that row is the one that follows the range above it, and it is sent there
    too.  Rows with equal ``order`` follow each other by their carried columns; null order sorts lowest.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df, bounds, last = with_range(df.withColumn("_key", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))), "_key", ranges)
    no = F.lit(None).cast("int")
    above = F.when(F.get(bounds, F.col("_range")) == F.col("_key"), F.col("_range") + 1).otherwise(no)
    wrapped = F.when(F.col("_key") == F.lit(last), F.lit(0)).otherwise(no)
    places = F.array(*[F.struct(at.alias("range"), F.lit(guest).alias("guest"))
                       for guest, at in enumerate((F.col("_range"), above, wrapped))])
    dealt = df.withColumn("_place", F.explode(F.filter(places, lambda p: p["range"].isNotNull()))).drop("_range")
    following = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_key"), *carried)
    return (dealt.withColumn("next", F.lead(F.struct(*carried)).over(following))
            .where(F.col("_place.guest") == 0).drop("_key", "_place"))


def fingerprint_documents(documents: DataFrame, lexicon: Column) -> DataFrame:
    """Fingerprint every whole text, and an edited text whose last third comes from the next document.

    The next document is the one with the next lower id; the last is followed by the
    first.  Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts count as empty.
    """
    df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = with_next_row(add_fingerprint(df, "text", "fingerprint", lexicon), "doc_id", ["text", "fingerprint"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    df = df.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint",
                   F.col("next.fingerprint").alias("next_fingerprint"),
                   F.concat(F.substring(F.col("text"), F.lit(1), size - third),
                            F.substring(F.col("next.text"), F.lit(1), third)).alias("edited"))
    df = add_fingerprint(df, "edited", "edited_fingerprint", lexicon)
    return df.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                     likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                     likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    documents = read_table(spark, data_dir, "documents")
    return fingerprint_documents(documents, build_lexicon(documents))
