"""Repairs of clean incidents whose codes, categories or areas don't match."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import category_key, strip_ws
from blotter.operators.clean import CLEAN_INCIDENTS_CTE
from blotter.operators.common import broadcast_if_small, materialize
from blotter.operators.spatial import grid_cells

#: Columns that a repair may change.
REPAIRED = ("iucr", "category", "area")


def repair_incidents(clean: DataFrame, codes: DataFrame, areas: DataFrame) -> DataFrame:
    """``clean`` with repaired offense codes, categories and community areas.

    An unknown code that is a listed one without its white space or leading zeros
    becomes that one. Categories are spelled alike, and a missing one is that of
    the code. A missing or unlisted area becomes the one with most incidents in
    the same grid cell (of equal ones the smallest), or null if the cell has none.
    ``repairs`` counts the changes of each row.
    """
    listed = broadcast_if_small(codes.select("iucr", F.col("category").alias("_listed_category")))
    bare = strip_ws("iucr")
    padded = F.when(F.length(bare) < 4, F.lpad(bare, 4, "0")).otherwise(bare)
    exact = listed.select(F.col("iucr").alias("_exact"), F.col("_listed_category").alias("_exact_category"))
    mended = listed.select(F.col("iucr").alias("_padded"), F.col("_listed_category").alias("_padded_category"))
    rows = clean.join(exact, F.col("iucr") == F.col("_exact"), "left").join(mended, padded == F.col("_padded"), "left")
    spelled = category_key("category")
    category = F.when(spelled != "", spelled).otherwise(F.coalesce("_exact_category", "_padded_category"))

    known = broadcast_if_small(areas.select(F.col("area").cast("int").alias("_area")).distinct())
    cells = {f"_{name}": cell for name, cell in grid_cells().items()}
    rows = rows.withColumns(cells).join(known, F.col("area") == F.col("_area"), "left")
    majority = broadcast_if_small(materialize(cell_areas(clean, areas)))
    rows = rows.join(majority, list(cells), "left")
    repaired = {
        "iucr": F.coalesce("_exact", "_padded", "iucr"),
        "category": category,
        "area": F.coalesce("_area", "_cell_area"),
    }
    changed = [(~repaired[name].eqNullSafe(F.col(name))).cast("int") for name in REPAIRED]
    repairs = functools.reduce(Column.__add__, changed).alias("repairs")
    return rows.select(*(repaired.get(name, F.col(name)).alias(name) for name in clean.columns), repairs)


def cell_areas(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """The listed area with most incidents of each grid cell that has any."""
    known = broadcast_if_small(areas.select(F.col("area").cast("int").alias("area")).distinct())
    cells = [cell.alias(f"_{name}") for name, cell in grid_cells().items()]
    counts = clean.join(known, "area", "left_semi").select(*cells, "area").groupBy("_cell_y", "_cell_x", "area").count()
    most = F.max_by("area", F.struct("count", -F.col("area"))).alias("_cell_area")
    return counts.groupBy("_cell_y", "_cell_x").agg(most)


REPAIR_CLEAN_INCIDENTS_SQL = CLEAN_INCIDENTS_CTE + r""",
celled AS (
    SELECT *, floor(latitude / 0.005e0) AS cy, floor(longitude / 0.005e0) AS cx,
        regexp_replace(iucr, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS bare,
        upper(regexp_replace(regexp_replace(category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')) AS spelled
    FROM clean
),
votes AS (
    SELECT cy, cx, area, count(*) AS n FROM celled
    WHERE area IN (SELECT area FROM community_areas) GROUP BY ALL
),
cells AS (SELECT cy, cx, arg_max(area, (n, -area)) AS most FROM votes GROUP BY ALL),
fixed AS (
    SELECT c.*, coalesce(e.iucr, p.iucr, c.iucr) AS new_iucr,
        coalesce(nullif(spelled, ''), e.category, p.category) AS new_category,
        CASE WHEN area IN (SELECT area FROM community_areas) THEN area ELSE most END AS new_area
    FROM celled c
    LEFT JOIN offense_codes e ON e.iucr = c.iucr
    LEFT JOIN offense_codes p ON p.iucr = CASE WHEN length(bare) < 4 THEN lpad(bare, 4, '0') ELSE bare END
    LEFT JOIN cells USING (cy, cx)
)
SELECT * EXCLUDE (cy, cx, bare, spelled, new_iucr, new_category, new_area)
    REPLACE (new_iucr AS iucr, new_category AS category, new_area AS area),
    (iucr IS DISTINCT FROM new_iucr)::INT + (category IS DISTINCT FROM new_category)::INT
        + (area IS DISTINCT FROM new_area)::INT AS repairs
FROM fixed
"""
