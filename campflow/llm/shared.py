"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table (``name.parquet``) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later jobs read the written table, so neither a lost executor nor a second
    use repeats the work behind it.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def let(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` refers to it inside a lambda."""
    return F.get(F.transform(F.array(value), use), 0)


def with_range(df: DataFrame, key: str, ranges: int, weight: F.Column | None = None) -> tuple[DataFrame, F.Column, int | None]:
    """Deal rows into ``ranges`` value ranges of a long column, about equally full.

    Adds ``_range`` (from 0) and returns the ranges' upper bounds, which are values of
    existing rows, and the largest value.  Equal values share a range.  With a ``weight``,
    a row counts as often as its whole part says, and once more.
    """
    weighed = df if weight is None else df.select(key, F.explode(F.sequence(F.lit(0), weight.cast("int"))))
    cuts, last = weighed.agg(F.percentile_approx(key, [i / ranges for i in range(1, max(2, ranges))], 20 * ranges), F.max(key)).first()
    cuts = sorted(set(cuts or []) - {last})
    bounds = F.lit(cuts).cast("array<long>") if cuts else F.array().cast("array<long>")
    df = df.withColumn("_range", F.lit(0))
    for step in range(len(cuts).bit_length() - 1, -1, -1):  # binary search
        ahead = F.col("_range") + (1 << step)
        df = df.withColumn("_range", F.when(F.get(bounds, ahead - 1) < F.col(key), ahead).otherwise(F.col("_range")))
    return df, bounds, last


# Rows that a function gets at once.  Batches hold up to 10,000, and what is worked out for so many texts fills a worker's memory.
ROWS_AT_ONCE = 500


def map_batches(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Apply ``fn`` to a few hundred rows of ``df`` at a time: columns in as lists, columns out by name."""
    arrow_schema = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            out = fn(rows.to_pydict())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
