"""Typing, geocoding and boundary filtering of raw reservation exports, plus the
data-quality reports that explain what cleaning keeps and drops.

Point-in-area tests run on *distinct* locations only (ZIP points and facility
coordinates), and the answers are joined back to the reservations by key, so
the costly geometry work does not grow with the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campflow.functions import geometry as G
from campflow.operators import spatial
from campflow.operators.numbering import number_rows
from campflow.sources.tables import keep_table

TEXT_COLUMNS = ["historicalreservationid", "parentlocation", "park", "sitetype", "usetype",
                "inventorytype", "facilityid", "facilityzip", "facilitystate", "customerzip",
                "customerstate", "customercountry"]

# Column -> target type of the columns that are cast; every other column stays text.
CAST_TYPES = {
    "startdate": "date",
    "enddate": "date",
    "orderdate": "timestamp_ntz",
    "numberofpeople": "int",
    "facilitylongitude": "double",
    "facilitylatitude": "double",
}


# How a value of each type is written; Spark's casts also take years alone, NaN or trailing text.
FORMS = {
    "date": r"^\s*\d{4}-\d{2}-\d{2}\s*$",
    "timestamp_ntz": r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*$",
    "int": r"^\s*[+-]?\d+\s*$",
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
}


def _typed(c: str) -> Column:
    """The value in its type, or NULL if its text isn't written as one."""
    return F.when(F.col(c).rlike(FORMS[CAST_TYPES[c]]), F.trim(c).try_cast(CAST_TYPES[c]))


def _cast(c: str, strict: bool) -> Column:
    if strict:
        fail = F.raise_error(F.concat(F.lit(f"{c} is not a {CAST_TYPES[c]}: "), F.col(c)))
        return F.coalesce(_typed(c), F.when(F.col(c) != "", fail)).alias(c)
    return _typed(c).alias(c)


def type_reservations(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Cast the text columns: '' becomes NULL; a bad non-empty value fails the job
    (or becomes NULL with ``strict=False``).  ``nights`` stays text."""
    return raw.select(
        *TEXT_COLUMNS,
        _cast("startdate", strict), _cast("enddate", strict), _cast("orderdate", strict),
        "nights", _cast("numberofpeople", strict),
        _cast("facilitylongitude", strict), _cast("facilitylatitude", strict))


def cast_failures(raw: DataFrame) -> DataFrame:
    """Every non-empty value that would not cast: ``historicalreservationid, column_name, value``."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 ((F.col(c) != "") & _typed(c).isNull()).alias("bad"))
        for c in CAST_TYPES])
    return (raw.select("historicalreservationid", F.explode(checks).alias("c"))
            .where("c.bad")
            .select("historicalreservationid", "c.column_name", "c.value"))


def zip_point_keys(zips: DataFrame) -> DataFrame:
    """``zcta5ce10, zip_key, zip_x, zip_y``: the key drops leading zeros ('00601' -> '601')."""
    return zips.select(
        "zcta5ce10",
        F.col("zcta5ce10").cast("int").cast("string").alias("zip_key"),
        G.wkt_point_x("geom").alias("zip_x"),
        G.wkt_point_y("geom").alias("zip_y"))


def geocode_origins(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """Reservations whose customer ZIP text equals a ZIP key exactly, with the point."""
    keys = zip_point_keys(zips).select("zip_key", "zip_x", "zip_y")
    return (raw.join(keys, raw["customerzip"] == keys["zip_key"])
            .select("historicalreservationid", "customerzip", "zip_x", "zip_y"))


def project_facility_points(raw: DataFrame) -> DataFrame:
    """Facility points in metres from the longitude/latitude text (NULL unless both)."""
    lon = F.nullif(F.col("facilitylongitude"), F.lit("")).cast("double")
    lat = F.nullif(F.col("facilitylatitude"), F.lit("")).cast("double")
    x, y = G.project_xy(lon, lat)
    both = lon.isNotNull() & lat.isNotNull()
    return raw.select("historicalreservationid", "facilityid",
                      F.when(both, x).alias("facil_x"), F.when(both, y).alias("facil_y"))


def zip_area_lookup(zips: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ZIP key with its point and the array of area ids holding it (maybe empty)."""
    keys = zip_point_keys(zips)
    held = (spatial.points_in_areas(keys, ["zcta5ce10"], "zip_x", "zip_y", edges)
            .groupBy("zcta5ce10").agg(F.collect_set("area_id").alias("zip_areas")))
    return (keys.join(held, "zcta5ce10", "left")
            .select("zip_key", "zip_x", "zip_y",
                    F.coalesce("zip_areas", F.array().cast("array<bigint>")).alias("zip_areas")))


def facility_area_lookup(raw: DataFrame, edges: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct facility coordinates, as their texts, with the projected point and the areas holding it."""
    texts = ["facilitylongitude", "facilitylatitude"]
    x, y = G.project_xy("lon", "lat")
    # Written first: Spark would otherwise test the texts of every booking, before it drops the repeats.
    points = (keep_table(raw.select(*texts).distinct(), "coordinates")
              .select(*texts, _cast(texts[0], strict).alias("lon"), _cast(texts[1], strict).alias("lat"))
              .where("lon is not null and lat is not null")
              .select(*texts, x.alias("facil_x"), y.alias("facil_y")))
    held = (spatial.points_in_areas(points, texts, "facil_x", "facil_y", edges)
            .groupBy(*texts).agg(F.collect_set("area_id").alias("facil_areas")))
    return (points.join(held, texts, "left")
            .withColumn("facil_areas", F.coalesce("facil_areas", F.array().cast("array<bigint>"))))


CLEAN_COLUMNS = ["historicalreservationid", "parentlocation", "park", "sitetype", "usetype",
                 "inventorytype", "facilityid", "facilityzip", "facilitystate", "customerzip",
                 "customerstate", "customercountry", "startdate", "enddate", "orderdate", "nights",
                 "numberofpeople", "facil_x", "facil_y", "zip_x", "zip_y"]


def _lookups(raw: DataFrame, zips: DataFrame, areas: DataFrame, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """ZIP and facility lookups, written first: Spark then knows their size, and bookings stay where they are while they are small."""
    edges = spatial.area_edges(areas)
    return (keep_table(zip_area_lookup(zips, edges), "zip-areas"),
            keep_table(facility_area_lookup(raw, edges, strict), "facility-areas"))


def _locate(bookings: DataFrame, zip_lookup: DataFrame, facility_lookup: DataFrame, how: str) -> DataFrame:
    """Attach points and areas by the texts of ZIP and coordinates."""
    joined = bookings.join(zip_lookup, bookings["customerzip"] == zip_lookup["zip_key"], how)
    return joined.join(facility_lookup, ["facilitylongitude", "facilitylatitude"], how)


def clean_with(raw: DataFrame, zip_lookup: DataFrame, facility_lookup: DataFrame, strict: bool = True,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows of raw reservations, given prepared lookups; ``keep`` names further columns to pass on."""
    typed = raw.select(*TEXT_COLUMNS, *keep, "nights", *[_cast(c, strict) for c in CAST_TYPES if not c.startswith("facility")],
                       "facilitylongitude", "facilitylatitude")
    kept = _locate(typed, zip_lookup, facility_lookup, "inner").where(F.arrays_overlap("zip_areas", "facil_areas"))
    return kept.select(*CLEAN_COLUMNS, *keep)


def clean_rows(raw: DataFrame, zips: DataFrame, areas: DataFrame, strict: bool = True) -> DataFrame:
    """Typed reservations that have a ZIP point and facility coordinates, both inside
    (or on the border of) one same study-area row.  Repeated rows stay repeated."""
    return clean_with(raw, *_lookups(raw, zips, areas, strict), strict)


def clean_reservations(raw: DataFrame, zips: DataFrame, areas: DataFrame,
                       strict: bool = True) -> DataFrame:
    """The clean reservation table, rows numbered 1..n (``row_number``)."""
    numbered = number_rows(clean_rows(raw, zips, areas, strict))
    return numbered.select("row_number", *CLEAN_COLUMNS)


def drop_reasons(raw: DataFrame, zips: DataFrame, areas: DataFrame) -> DataFrame:
    """Raw rows counted by the first cleaning rule they fail (or 'kept')."""
    joined = _locate(raw.select("customerzip", "facilitylongitude", "facilitylatitude"), *_lookups(raw, zips, areas), "left")
    reason = (F.when(F.col("zip_key").isNull(), "no_zip_match")
              .when((F.coalesce("facilitylongitude", F.lit("")) == "") | (F.coalesce("facilitylatitude", F.lit("")) == ""),
                    "no_facility_coordinates")
              .when(F.coalesce(F.size("facil_areas"), F.lit(0)) == 0, "facility_outside")
              .when(~F.arrays_overlap("zip_areas", "facil_areas"), "zip_outside")
              .otherwise("kept"))
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("reservations"))


def recover_dropped(raw: DataFrame, zips: DataFrame, areas: DataFrame) -> DataFrame:
    """Clean rows won back from dropped reservations, with ``mended``: 'zip', 'location' or 'both'.

    * A ZIP typed with blanks around it, leading zeros or a four-digit suffix becomes its key.
      A blank one takes the key of its order's rows, if these hold exactly one known key.
    * If a coordinate is missing, both come from the facility's other rows, if these hold
      exactly one pair of numbers.

    Empty order numbers and facility ids link no rows.  Repeated rows stay repeated.
    """
    zip_lookup, facility_lookup = _lookups(raw, zips, areas)
    lon, lat = F.coalesce("facilitylongitude", F.lit("")), F.coalesce("facilitylatitude", F.lit(""))
    digits = F.regexp_extract("customerzip", r"^\s*([0-9]{1,5})(-[0-9]{4})?\s*$", 1)
    typed_key = F.when(digits != "", digits.cast("int").cast("string"))

    # A least and a largest value that agree mean that there is only one.
    known = zip_lookup.select(F.col("zip_key").alias("known_key"))
    of_order = (raw.where("ordernumber != ''").select("ordernumber", typed_key.alias("known_key")).join(known, "known_key")
                .groupBy("ordernumber").agg(F.min("known_key").alias("order_key"), F.max("known_key").alias("_last"))
                .where("order_key = _last").drop("_last"))
    numbers = [F.col(c).cast("double").alias(c) for c in ("facilitylongitude", "facilitylatitude")]
    pair = F.struct(F.struct(*numbers).alias("numbers"), lon.alias("lon"), lat.alias("lat"))
    of_facility = (raw.where((F.col("facilityid") != "") & (lon != "") & (lat != "")).groupBy("facilityid")
                   .agg(F.min(pair).alias("place"), F.max(pair).alias("_last"))
                   .where("place.numbers = _last.numbers").drop("_last"))

    located = _locate(raw, zip_lookup, facility_lookup, "left")
    dropped = located.where(~F.coalesce(F.arrays_overlap("zip_areas", "facil_areas"), F.lit(False))).select(*raw.columns)
    joined = (dropped.join(of_order, "ordernumber", "left")
              .join(keep_table(of_facility, "facility-places"), "facilityid", "left"))
    key = F.coalesce(typed_key, F.when(F.trim(F.regexp_replace("customerzip", r"\s", "")) == "", F.col("order_key")), F.col("customerzip"))
    no_place = ((lon == "") | (lat == "")) & F.col("place").isNotNull()
    new_zip = key != F.col("customerzip")
    mended = F.when(new_zip & no_place, "both").when(new_zip, "zip").when(no_place, "location")
    fixed = joined.withColumns({
        "mended": mended, "customerzip": key,
        "facilitylongitude": F.when(no_place, F.col("place.lon")).otherwise(F.col("facilitylongitude")),
        "facilitylatitude": F.when(no_place, F.col("place.lat")).otherwise(F.col("facilitylatitude"))})
    return clean_with(fixed.where("mended is not null"), zip_lookup, facility_lookup, keep=("mended",))


def unmatched_zip_forms(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """How customer ZIP texts that fail geocoding were typed, with rows lost per form."""
    keys = zip_point_keys(zips).select("zip_key")
    missed = raw.join(keys, raw["customerzip"] == keys["zip_key"], "left_anti").select("customerzip")
    z = F.col("customerzip")
    form = (F.when(z.rlike(r"^\s*$"), "blank")
            .when(z.rlike(r"^\s|\s$"), "padded")
            .when(z.rlike(r"^[0-9]{5}-[0-9]{4}$"), "zip_plus4")
            .when(z.rlike(r"^0[0-9]{4}$"), "leading_zero")
            .when(z.rlike(r"[^0-9]"), "foreign")
            .otherwise("unknown_code"))
    return (missed.groupBy(form.alias("form"))
            .agg(F.count_distinct(z).alias("distinct_values"), F.count(F.lit(1)).alias("reservations")))


def reservation_duplicates(raw: DataFrame) -> DataFrame:
    """Ids with more than one row: ``copies`` and whether all copies are identical.

    Rows are compared by a digest of all their values, so that no whole row has to travel.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256))
    return (raw.select("historicalreservationid", digest.alias("digest")).groupBy("historicalreservationid")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("digest").alias("least"), F.max("digest").alias("largest"))
            .where(F.col("copies") > 1)
            .select("historicalreservationid", "copies", (F.col("least") == F.col("largest")).alias("identical")))


def facility_location_conflicts(raw: DataFrame) -> DataFrame:
    """Facilities listed at two or more distinct (longitude, latitude) locations."""
    located = raw.where((F.col("facilitylongitude") != "") & (F.col("facilitylatitude") != ""))
    loc = F.struct(F.col("facilitylongitude").cast("double").alias("lon"),
                   F.col("facilitylatitude").cast("double").alias("lat"))
    return (located.groupBy("facilityid")
            .agg(F.count_distinct(loc).alias("locations"), F.count(F.lit(1)).alias("reservations"))
            .where(F.col("locations") >= 2))


def zip_points_in_study_area(zips: DataFrame, areas: DataFrame) -> DataFrame:
    """``zcta5ce10, area_id`` for every area row holding the ZIP point."""
    keys = zip_point_keys(zips)
    return spatial.points_in_areas(keys, ["zcta5ce10"], "zip_x", "zip_y", spatial.area_edges(areas))
