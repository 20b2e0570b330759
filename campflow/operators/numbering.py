"""Dense row numbers without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task.  Instead the rows are (range-)partitioned, materialised in the shared
checkpoint folder so that partitions are stable if a task is re-run, counted per
partition (one small row per partition), and numbered as partition offset plus
position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campflow.session import checkpoint_dir


def number_rows(df: DataFrame, order_by: list | None = None, name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n without gaps.

    With ``order_by`` the numbers follow that order (it should be unique to be
    reproducible); without it the order is the storage order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)  # fail early when there is no shared folder
    if order_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    stable = df.checkpoint(eager=True)
    tagged = stable.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets per partition: one row per partition, bounded by the partition count.
    offsets = counts.select(
        "_pid", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_off"))
    numbered = (tagged.join(F.broadcast(offsets), "_pid")
                .withColumn(name, F.coalesce(F.col("_off"), F.lit(0))
                            + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1))
    return numbered.drop("_pid", "_mid", "_off")
