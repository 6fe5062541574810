"""Static reference files: cell positions, regions, the bridge, profiles.

Each delivered file is a set of text lines, stripped of white space at both
ends and split on '|'. A file with any blank or malformed line is refused
whole before anything is written. Within a file the lowest line number wins
per key, and keys already stored keep their stored row: loads only insert.

Layouts (fields, in order):
  cells         cell_id | latitude | longitude                 exactly 3
  regions       region_id | lat,lon | boundary [| ignored ...]  3 or more
  region_cells  region_id | cell_id                             exactly 2
  user_profiles imsi | gender | age_group                       exactly 3
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens import schemas
from crowdlens.functions.columns import DECIMAL_TEXT, INT_TEXT, field, split_fields, strip_ws
from crowdlens.operators.keys import enforce_foreign_keys, first_row_per_key
from crowdlens.sources.store import insert_new, read_if_exists

#: Default file of each table in a delivery.
DEFAULT_FILES = {
    "cells": "static/cell_loc.txt",
    "regions": "static/region_center_loc.txt",
    "region_cells": "static/region_cell.txt",
    "user_profiles": "static/user_info.txt",
}
#: File-name prefix of each table, in load order: parents before the bridge.
FILE_PREFIXES = (
    ("cells", "static/cell_loc"),
    ("regions", "static/region_center_loc"),
    ("region_cells", "static/region_cell"),
    ("user_profiles", "static/user_info"),
)
KEYS = {"cells": ["cell_id"], "regions": ["region_id"],
        "region_cells": ["region_id", "cell_id"], "user_profiles": ["imsi"]}
SCHEMAS = {"cells": schemas.CELLS, "regions": schemas.REGIONS,
           "region_cells": schemas.REGION_CELLS, "user_profiles": schemas.USER_PROFILES}


class MalformedFileError(ValueError):
    """A delivered file holds a blank or malformed line and is refused whole."""


def decimal_field(text: F.Column, precision: int, scale: int = 8) -> F.Column:
    """A plain decimal rounded half away from zero to ``scale`` places; null
    when the text is not a plain decimal or the value does not fit.

    The text is cut after scale + 1 fraction digits before casting: that digit
    alone decides rounding away from zero, and cutting avoids rounding twice.
    """
    kept = F.regexp_extract(text, rf"^[+-]?[0-9]+(\.[0-9]{{0,{scale + 1}}})?", 0)
    value = F.round(kept.try_cast(f"decimal(38,{scale + 1})"), scale)
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < limit),
                  value.cast(f"decimal({precision},{scale})"))


def int_field(text: F.Column) -> F.Column:
    """A delivered integer field (optional sign, ASCII digits) that fits INT, else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def file_lines(static_lines: DataFrame, file_name: str) -> DataFrame:
    """The distinct lines of one delivered file."""
    return (static_lines.where(F.col("file_name") == F.lit(file_name))
            .select("line_no", "line").dropDuplicates(["line_no"]))


def parse_file(static_lines: DataFrame, file_name: str, table: str,
               coord_order: str = "lat,lon") -> DataFrame:
    """Parsed rows of one file for ``table`` with an ``_ok`` flag per line.
    ``coord_order`` says how a region centre is written: 'lat,lon' or 'lon,lat'."""
    lines = (file_lines(static_lines, file_name)
             .select("line_no", strip_ws("line").alias("_stripped"))
             .withColumn("_parts", split_fields("_stripped")))
    parts = F.col("_parts")
    n = F.size(parts)
    f = [field(parts, i) for i in range(3)]
    if table == "cells":
        cols = [f[0].alias("cell_id"), decimal_field(f[1], 10).alias("latitude"),
                decimal_field(f[2], 11).alias("longitude")]
        ok = (F.col("_n") == 3) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    elif table == "regions":
        centre = split_fields(f[1], ",")
        if coord_order not in ("lat,lon", "lon,lat"):
            raise ValueError(f"coord_order must be 'lat,lon' or 'lon,lat', not {coord_order!r}")
        lat_i, lon_i = (0, 1) if coord_order == "lat,lon" else (1, 0)
        cols = [f[0].alias("region_id"), F.lit(None).cast("string").alias("region_name"),
                decimal_field(field(centre, lat_i), 10).alias("center_latitude"),
                decimal_field(field(centre, lon_i), 11).alias("center_longitude"),
                f[2].alias("boundary"), F.size(centre).alias("_centre_n")]
        ok = ((F.col("_n") >= 3) & (F.col("_centre_n") == 2) & F.col("center_latitude").isNotNull()
              & F.col("center_longitude").isNotNull())
    elif table == "region_cells":
        cols = [f[0].alias("region_id"), f[1].alias("cell_id")]
        ok = F.col("_n") == 2
    elif table == "user_profiles":
        cols = [f[0].alias("imsi"), int_field(f[1]).alias("gender"),
                int_field(f[2]).alias("age_group")]
        ok = (F.col("_n") == 3) & F.col("gender").isNotNull() & F.col("age_group").isNotNull()
    else:
        raise ValueError(f"unknown static table {table!r}")
    parsed = lines.select("line_no", "_stripped", n.alias("_n"), *cols)
    ok = (F.col("_stripped") != "") & ok
    return parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def well_formed_rows(static_lines: DataFrame, file_name: str, table: str,
                     coord_order: str = "lat,lon") -> DataFrame:
    """The file's rows, first line per key; raises MalformedFileError when any
    line is blank or malformed."""
    parsed = parse_file(static_lines, file_name, table, coord_order)
    if not parsed.where(~F.col("_ok")).isEmpty():
        raise MalformedFileError(f"{file_name}: blank or malformed line")
    columns = [f.name for f in SCHEMAS[table].fields]
    keys = KEYS[table]
    if table == "region_cells":
        return parsed.select(*columns).distinct()
    return first_row_per_key(parsed.select(*columns, "line_no"), keys, ["line_no"]).select(*columns)


@dataclass
class TableStore:
    """A stored table as a read-only base plus a folder of inserted rows."""
    base: DataFrame
    delta: str

    def current(self, spark: SparkSession, table: str) -> DataFrame:
        """Stored rows plus inserted ones; a bridge pair stored twice shows once."""
        columns = [f.name for f in SCHEMAS[table].fields]
        rows = self.base.select(*columns).unionByName(read_if_exists(spark, self.delta, SCHEMAS[table]))
        return rows.distinct() if table == "region_cells" else rows


def load_file(spark: SparkSession, static_lines: DataFrame, file_name: str, table: str,
              store: TableStore, parents: dict[str, DataFrame] | None = None) -> int:
    """Load one file into ``store``; return rows inserted. For the bridge,
    ``parents`` holds the current cells and regions; pairs missing either
    parent are skipped."""
    rows = well_formed_rows(static_lines, file_name, table)
    if table == "region_cells":
        rows = enforce_foreign_keys(rows, parents["regions"], parents["cells"])
    return insert_new(rows, store.current(spark, table), KEYS[table], store.delta)


def rows_after_default(spark: SparkSession, static_lines: DataFrame, table: str,
                       stored: DataFrame) -> DataFrame:
    """A table as loading its default file would leave it, without writing.
    A refused default file leaves the table as stored."""
    columns = [f.name for f in SCHEMAS[table].fields]
    try:
        rows = well_formed_rows(static_lines, DEFAULT_FILES[table], table)
    except MalformedFileError:
        return stored.select(*columns)
    fresh = rows.join(stored.select(*KEYS[table]), KEYS[table], "left_anti")
    return stored.select(*columns).unionByName(fresh.select(*columns))


def region_cell_orphans(spark: SparkSession, static_lines: DataFrame, cells: DataFrame,
                        regions: DataFrame, file_name: str = DEFAULT_FILES["region_cells"]) -> DataFrame:
    """Bridge pairs of a file whose region or cell does not exist after the
    delivery's default cell and region files are loaded."""
    cells_after = rows_after_default(spark, static_lines, "cells", cells)
    regions_after = rows_after_default(spark, static_lines, "regions", regions)
    pairs = parse_file(static_lines, file_name, "region_cells").where("_ok").select(
        "region_id", "cell_id").distinct()
    flagged = (pairs
               .join(regions_after.select("region_id").distinct().withColumn("_r", F.lit(True)),
                     "region_id", "left")
               .join(cells_after.select("cell_id").distinct().withColumn("_c", F.lit(True)),
                     "cell_id", "left"))
    missing = (F.when(F.col("_r").isNull() & F.col("_c").isNull(), F.lit("both"))
               .when(F.col("_r").isNull(), F.lit("region"))
               .when(F.col("_c").isNull(), F.lit("cell")))
    return flagged.select("region_id", "cell_id", missing.alias("missing")).where(
        F.col("missing").isNotNull())


def table_of(file_name: str) -> str | None:
    """The target table of a delivered file, from its name prefix."""
    for table, prefix in FILE_PREFIXES:
        if file_name.startswith(prefix):
            return table
    return None


def load_static_files(spark: SparkSession, static_lines: DataFrame,
                      stores: dict[str, TableStore]) -> DataFrame:
    """Load every file of a delivery, parents first, each file against the
    tables as the files before it left them. Refused files write nothing and
    the others still load. Returns one summary row per file.

    The loop runs over file names only (a delivery holds a handful of files);
    every file is loaded by distributed jobs.
    """
    names = [r[0] for r in static_lines.select("file_name").distinct().collect()]
    order = {t: i for i, (t, _) in enumerate(FILE_PREFIXES)}
    files = sorted(((table_of(n), n) for n in names if table_of(n)), key=lambda p: (order[p[0]], p[1]))
    summary = []
    for table, name in files:
        parents = None
        if table == "region_cells":
            parents = {t: stores[t].current(spark, t) for t in ("cells", "regions")}
        n_lines = file_lines(static_lines, name).count()
        try:
            inserted = load_file(spark, static_lines, name, table, stores[table], parents)
            loaded = True
        except MalformedFileError:
            inserted, loaded = 0, False
        summary.append((name, table, n_lines, loaded, inserted))
    return spark.createDataFrame(
        summary, "file_name string, target string, lines bigint, loaded boolean, inserted bigint")
