"""Jobs loading a delivery of static files into the reference tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.columns import recode_age
from crowdlens.plans.inputs import table
from crowdlens.session import new_work_dir
from crowdlens.sources import static as S
from crowdlens.sources.ddl import create_tables


def _load_one(spark: SparkSession, folder: str, tbl: str, file_name: str | None) -> DataFrame:
    """Load one file into a table whose stored rows are the folder's table and
    whose inserts go to a fresh work folder; return the table after the load."""
    static_lines = table(spark, folder, "static_lines")
    store = S.TableStore(table(spark, folder, tbl), new_work_dir(spark, tbl))
    parents = None
    if tbl == "region_cells":
        parents = {t: S.rows_after_default(spark, static_lines, t, table(spark, folder, t))
                   for t in ("cells", "regions")}
    S.load_file(spark, static_lines, file_name or S.DEFAULT_FILES[tbl], tbl, store, parents)
    return store.current(spark, tbl)


def load_cells_job(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Cells after loading a cell-position file (default the delivery's cell_loc.txt)."""
    return _load_one(spark, folder, "cells", file_name)


def load_regions_job(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Regions after loading a region file (default region_center_loc.txt); new names are null."""
    return _load_one(spark, folder, "regions", file_name)


def load_region_cells_job(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """The bridge after loading a region-to-cell file, parents as the delivery's default files leave them."""
    return _load_one(spark, folder, "region_cells", file_name)


def load_user_profiles_job(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Profiles after loading a profile file (default user_info.txt); codes are not range-checked."""
    return _load_one(spark, folder, "user_profiles", file_name)


def load_static_files_job(spark: SparkSession, folder: str, stores: dict | None = None) -> DataFrame:
    """Load every static file of the folder's delivery into work-folder inserts."""
    if stores is None:
        root = new_work_dir(spark, "static")
        stores = {t: S.TableStore(table(spark, folder, t), f"{root}/{t}") for t in S.KEYS}
    return S.load_static_files(spark, table(spark, folder, "static_lines"), stores)


def region_cell_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the delivery's bridge file whose region or cell is missing, and which."""
    return S.region_cell_orphans(spark, table(spark, folder, "static_lines"),
                                 table(spark, folder, "cells"), table(spark, folder, "regions"))


def profile_age_recode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with ages in years recoded to age codes, flagging changed rows."""
    profiles = table(spark, folder, "user_profiles")
    recoded = recode_age("age_group")
    return profiles.select("imsi", "gender", recoded.alias("age_group"),
                           (~recoded.eqNullSafe(profiles["age_group"])).alias("recoded"))


def create_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the database and its seven tables in a work folder and list them
    with their row counts after linking the folder's stored tables."""
    # A database of its own per call: its tables would otherwise keep the first folder's rows.
    return create_tables(spark, f"crowd_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "warehouse"), folder)


# Reference statements (DuckDB dialect over the stored tables) of what the
# jobs above return; the tests compare each job with its statement.
PROFILE_AGE_RECODE_SQL = """
WITH r AS (SELECT imsi, gender, age_group AS stored,
  CAST(CASE WHEN age_group BETWEEN 1 AND 4 THEN age_group
            WHEN age_group BETWEEN 5 AND 9 THEN 1
            WHEN age_group BETWEEN 10 AND 19 THEN 2
            WHEN age_group BETWEEN 20 AND 39 THEN 3
            WHEN age_group BETWEEN 40 AND 150 THEN 4 END AS INTEGER) AS age_group
  FROM user_profiles)
SELECT imsi, gender, age_group, age_group IS DISTINCT FROM stored AS recoded FROM r
"""

# Lines of one delivered file, stripped and split, with the decimal fields
# cut after nine fraction digits (the digit that decides rounding).
_STATIC_FIELDS = """
WITH d AS (SELECT DISTINCT line_no, line FROM static_lines WHERE file_name = '{file}'),
s AS (SELECT line_no, regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS stripped FROM d)
SELECT line_no, stripped, string_split(stripped, '|') AS f FROM s
"""


def _decimal_sql(text: str, precision: int) -> str:
    kept = f"regexp_extract({text}, '^[+-]?[0-9]+(\\.[0-9]{{0,9}})?', 0)"
    value = f"round(TRY_CAST({kept} AS DECIMAL(38,9)), 8)"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND abs({value}) < {10 ** (precision - 8)} THEN CAST({value} AS DECIMAL({precision},8)) END")


LOAD_CELLS_SQL = f"""
WITH p AS ({_STATIC_FIELDS.format(file='static/cell_loc.txt')}),
v AS (SELECT line_no, f[1] AS cell_id, {_decimal_sql('f[2]', 10)} AS latitude,
             {_decimal_sql('f[3]', 11)} AS longitude, len(f) = 3 AND stripped <> '' AS ok FROM p),
firsts AS (SELECT cell_id, arg_min({{'a': latitude, 'b': longitude}}, line_no) AS r FROM v GROUP BY cell_id)
SELECT cell_id, latitude, longitude FROM cells
UNION ALL
SELECT cell_id, r.a, r.b FROM firsts
WHERE cell_id NOT IN (SELECT cell_id FROM cells)
  AND NOT EXISTS (SELECT 1 FROM v WHERE NOT coalesce(ok AND latitude IS NOT NULL AND longitude IS NOT NULL, false))
"""

LOAD_REGIONS_SQL = f"""
WITH p AS ({_STATIC_FIELDS.format(file='static/region_center_loc.txt')}),
c AS (SELECT *, string_split(f[2], ',') AS centre FROM p),
v AS (SELECT line_no, f[1] AS region_id, {_decimal_sql('centre[1]', 10)} AS center_latitude,
             {_decimal_sql('centre[2]', 11)} AS center_longitude, f[3] AS boundary,
             len(f) >= 3 AND len(centre) = 2 AND stripped <> '' AS ok FROM c),
firsts AS (SELECT region_id, arg_min({{'a': center_latitude, 'b': center_longitude, 'c': boundary}}, line_no) AS r
           FROM v GROUP BY region_id)
SELECT region_id, region_name, center_latitude, center_longitude, boundary FROM regions
UNION ALL
SELECT region_id, CAST(NULL AS VARCHAR), r.a, r.b, r.c FROM firsts
WHERE region_id NOT IN (SELECT region_id FROM regions)
  AND NOT EXISTS (SELECT 1 FROM v WHERE NOT coalesce(ok AND center_latitude IS NOT NULL
                                                     AND center_longitude IS NOT NULL, false))
"""

LOAD_USER_PROFILES_SQL = f"""
WITH p AS ({_STATIC_FIELDS.format(file='static/user_info.txt')}),
v AS (SELECT line_no, f[1] AS imsi,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS gender,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age_group,
             len(f) = 3 AND stripped <> '' AS ok FROM p),
firsts AS (SELECT imsi, arg_min({{'g': gender, 'a': age_group}}, line_no) AS r FROM v GROUP BY imsi)
SELECT imsi, gender, age_group FROM user_profiles
UNION ALL
SELECT imsi, r.g, r.a FROM firsts
WHERE imsi NOT IN (SELECT imsi FROM user_profiles)
  AND NOT EXISTS (SELECT 1 FROM v WHERE NOT coalesce(ok AND gender IS NOT NULL AND age_group IS NOT NULL, false))
"""

_PAIRS = f"""
SELECT DISTINCT f[1] AS region_id, f[2] AS cell_id
FROM ({_STATIC_FIELDS.format(file='static/region_cell.txt')}) p WHERE len(f) = 2 AND stripped <> ''
"""

LOAD_REGION_CELLS_SQL = f"""
WITH c AS ({LOAD_CELLS_SQL}), r AS ({LOAD_REGIONS_SQL})
SELECT region_id, cell_id FROM region_cells
UNION
SELECT region_id, cell_id FROM ({_PAIRS}) p
WHERE region_id IN (SELECT region_id FROM r) AND cell_id IN (SELECT cell_id FROM c)
"""

REGION_CELL_ORPHANS_SQL = f"""
WITH c AS ({LOAD_CELLS_SQL}), r AS ({LOAD_REGIONS_SQL}),
m AS (SELECT region_id, cell_id, region_id NOT IN (SELECT region_id FROM r) AS no_region,
             cell_id NOT IN (SELECT cell_id FROM c) AS no_cell FROM ({_PAIRS}) p)
SELECT region_id, cell_id,
       CASE WHEN no_region AND no_cell THEN 'both' WHEN no_region THEN 'region' ELSE 'cell' END AS missing
FROM m WHERE no_region OR no_cell
"""
