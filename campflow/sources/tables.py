"""Readers and writers for the raw inputs and the stage tables.

Raw reservation exports are read with every column as text, by column name, so
that typing and cleaning stay explicit steps.  Stage tables are Parquet folders;
each composed job writes its stages under one run folder of the shared
checkpoint folder, which also cuts lineage between stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campflow.session import new_run_dir

# Columns of a raw reservation export, all text.
RESERVATION_COLUMNS = [
    "historicalreservationid", "ordernumber", "agency", "parentlocation", "park", "sitetype",
    "usetype", "inventorytype", "facilityid", "facilityzip", "facilitystate", "facilitylongitude",
    "facilitylatitude", "customerzip", "customerstate", "customercountry", "totalpaid", "startdate",
    "enddate", "orderdate", "nights", "numberofpeople", "equipmentdescription",
]
RESERVATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RESERVATION_COLUMNS])

# Quotes inside a field are doubled, and a backslash is an ordinary character.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxColumns": 20480}

OSM_LINE_SCHEMA = T.StructType([
    T.StructField("ogc_fid", T.LongType()),
    T.StructField("_ogr_geometry_", T.BinaryType()),
    T.StructField("osm_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("highway", T.StringType()),
    T.StructField("waterway", T.StringType()),
    T.StructField("z_order", T.IntegerType()),
    T.StructField("other_tags", T.StringType()),
])


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one or more CSV files, every column as text under its lower-case name.

    Each file is read by its own header, so files may differ in the order and case of
    their columns; a column that a file lacks is empty there.  Values come back exactly,
    blanks and line breaks included, and an empty field is ``''``.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        # Reads the first line only.
        header = tuple(c.lstrip("\ufeff").strip().lower() for c in spark.read.options(**CSV_OPTIONS).csv(file).columns)
        files.setdefault(header, []).append(file)
    names = list(dict.fromkeys(c for header in files for c in header))
    tables = [spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(**CSV_OPTIONS).csv(paths)
              .select(*[(F.coalesce(c, F.lit("")) if c in header else F.lit("")).alias(c) for c in names])
              for header, paths in files.items() if header]
    if not tables:
        raise ValueError(f"no CSV file with a header in {path}")
    return reduce(DataFrame.unionByName, tables)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_files(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def _need(df: DataFrame, path: str, *columns: str) -> dict[str, str]:
    """The table's column names by their lower-case form; fails if one of ``columns`` is missing."""
    names = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return names


def table_path(folder: str, name: str, kind: str = "parquet") -> str:
    """Path of one input table (``name.parquet``) inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.{kind}"


def read_reservations(spark: SparkSession, path: str) -> DataFrame:
    """Raw reservations, every column as text and matched by name in any case.

    Missing values read as '', and so do missing columns other than the reservation id.
    """
    df = _read(spark, path)
    names = _need(df, path, "historicalreservationid")
    return df.select(*[(F.coalesce(F.col(names[c]).cast("string"), F.lit("")) if c in names else F.lit("")).alias(c)
                       for c in RESERVATION_COLUMNS])


def read_zip_points(spark: SparkSession, path: str) -> DataFrame:
    """ZIP code points: ``zcta5ce10`` text and ``geom`` WKT point in metres."""
    df = _read(spark, path)
    names = _need(df, path, "zcta5ce10", "geom")
    return df.select(*[F.col(names[c]).cast("string").alias(c) for c in ("zcta5ce10", "geom")])


def load_csv_export(spark: SparkSession, reservations: str, zip_points: str, target: str) -> DataFrame:
    """Load a reservation export and a ZIP point file from CSV into raw tables below ``target``.

    Returns the reservations.  A run over ``target`` then reads both like any other input.
    """
    write_table(read_zip_points(spark, zip_points), table_path(target, "zip_points"))
    return write_table(read_reservations(spark, reservations), table_path(target, "reservations"))


def read_osm_lines(spark: SparkSession, path: str) -> DataFrame:
    """The map line layer with EWKB geometry."""
    df = _read(spark, path)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in OSM_LINE_SCHEMA])


def read_study_area(spark: SparkSession, path: str) -> DataFrame:
    """Study-area rows: ``area_id``, ``name`` and a WKT (multi)polygon in metres."""
    return _read(spark, path).select(
        F.col("area_id").cast("bigint"), F.col("name").cast("string"), F.col("geom").cast("string"))


class Inputs:
    """The raw inputs of a run, read lazily from one folder.

    The reservation export and the ZIP points may be CSV files (``export="csv"``).
    """

    def __init__(self, spark: SparkSession, folder: str, export: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.export = export

    def reservations(self) -> DataFrame:
        return read_reservations(self.spark, table_path(self.folder, "reservations", self.export))

    def zip_points(self) -> DataFrame:
        return read_zip_points(self.spark, table_path(self.folder, "zip_points", self.export))

    def osm_lines(self) -> DataFrame:
        return read_osm_lines(self.spark, table_path(self.folder, "osm_lines"))

    def osm_extract(self) -> DataFrame:
        """A newer map extract, one file block per row."""
        return self.spark.read.parquet(table_path(self.folder, "osm_extract")).select("block_id", "data")

    def state_areas(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "state_areas"))

    def study_area(self) -> DataFrame:
        return read_study_area(self.spark, table_path(self.folder, "study_area"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Materialise a stage as Parquet and return a DataFrame reading it back.

    ``mode`` is ``"errorifexists"`` for tables that must be new and
    ``"overwrite"`` for tables that replace an old one.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_table(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows to a new folder of the shared checkpoint folder and read them back.

    Unlike ``checkpoint()``, this computes the rows once, and Spark knows the table's size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: Spark's writer leaves a marker file then."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def append_routes(routes: DataFrame, path: str, key: str = "trip_id") -> int:
    """Append routes whose key is not yet in the route table; a rerun adds nothing.

    Returns the number of rows appended.
    """
    spark = routes.sparkSession
    try:
        existing = spark.read.schema(routes.schema).parquet(path).select(key).distinct()
        fresh = routes.join(existing, key, "left_anti")
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        fresh = routes
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return n


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a derived table as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
